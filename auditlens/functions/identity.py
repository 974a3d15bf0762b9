"""Caller identity expressions over the ``userIdentity`` struct."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def principal() -> Column:
    """The caller: ``userIdentity.userName``, else ``userIdentity.arn``."""
    return F.coalesce(F.col("userIdentity.userName"), F.col("userIdentity.arn"))


def has_no_invoker() -> Column:
    """The call was made directly, not by a service on the caller's behalf.

    A NULL ``userIdentity`` has no invoker either, so it passes.
    """
    return F.col("userIdentity.invokedBy").isNull()


def is_human_caller() -> Column:
    """Direct call by an identity whose type is set and is not ``AWSService``.

    A NULL ``userIdentity`` or type gives NULL, which a filter drops.
    """
    return has_no_invoker() & (F.col("userIdentity.type") != F.lit("AWSService"))
