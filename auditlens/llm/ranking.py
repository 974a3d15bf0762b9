"""Keeping the best rows of many groups, first inside a task and then over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOTS = 32
PENDING = 200_000


class Best:
    """The ``most`` highest-scoring ids of each group seen so far; of equal scores the smaller id is better."""

    def __init__(self, groups: int, most: int, least: np.ndarray) -> None:
        self.most, self.least = most, np.broadcast_to(least, groups).copy()
        self.kept, self.pending, self.waiting = np.zeros((3, 0), np.int64), [], 0

    def add(self, group: np.ndarray, score: np.ndarray, number: np.ndarray) -> None:
        """Takes candidates in. Those below ``least`` of their group can be left out beforehand."""
        self.pending.append(np.array([group, score, number], np.int64))
        self.waiting += len(group)
        if self.waiting > PENDING:
            self.rows()

    def rows(self) -> np.ndarray:
        """Group, score and id of the rows kept, in that order of columns, and raises ``least`` to what a new row must reach."""
        rows = np.hstack([self.kept, *self.pending])
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        full = rows[:, rank == self.most - 1]
        self.least[full[0]] = full[1]
        self.kept, self.pending, self.waiting = rows[:, rank < self.most], [], 0
        return self.kept


def _first(found: DataFrame, most: int, groups: list[str], number: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last(number))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def best_of_tasks(found: DataFrame, most: int, groups: list[str], number: str) -> DataFrame:
    """The first ``most`` rows of each group by falling ``score``, then ``number``, and their ``rank`` from 1.

    Every task leaves its own best rows, so their number grows with the tasks;
    lots keep those of one group from meeting in one task before most are gone.
    """
    lots = _first(found.withColumn("lot", F.pmod(F.xxhash64(number), F.lit(LOTS))), most, [*groups, "lot"], number)
    return _first(lots.drop("lot"), most, groups, number)
