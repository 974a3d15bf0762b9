import math
import re
from collections import Counter

from auditlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, most):
    """The same ranking, worked out for every pair of item and document."""
    terms = [(i, TERM.findall((t or "").translate(UPPER))) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    having = Counter(t for _, words in terms for t in set(words))
    out = []
    for item in sorted({i for i, _ in items}):
        wanted = {t for i, body in items if i == item for t in TERM.findall((body or "").translate(UPPER))}
        scored = []
        for doc_id, words in terms:
            tf, m = Counter(words), 50 + 50 * len(words) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m))
                for t in wanted if t in tf
            )
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:most], 1)]
    return out


# Made-up texts: neighbouring and repeated terms, marks inside words, letters beyond ASCII, ties, nulls.
DOCS = [
    (1, "The cat, the CAT and the dog"), (2, "cat"), (3, "dog_cat dog-dog"), (4, None), (5, ""), (6, "... !"),
    (7, "Été ÉTÉ été naïve"), (8, "cat"), (9, "concat cats scatter"), (10, "the " * 30_000 + "end"), (11, "dog cat dog\x7fcat"),
]
ITEMS = [(1, "cat dog"), (2, "ÉTÉ the"), (3, None), (4, "?"), (5, "absent"), (1, "cat dog"), (6, "the end of the cat")]


def test_ranks_equal_a_comparison_of_all_pairs(spark, stored):
    items = spark.createDataFrame([(i, t, 0) for i, t in ITEMS], "item_id long, text string, score int")
    for most in (2, 50):
        found = lexical_search.ranked_documents(stored(DOCS, parts=3), items, most)
        assert sorted(map(tuple, found.collect())) == plain_search(DOCS, ITEMS, most)


def test_items_in_several_blocks_are_ranked_alike(spark, stored, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 2)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.ranked_documents(stored(DOCS), items).collect())) == plain_search(DOCS, ITEMS, 50)


def test_empty_tables_give_no_rows(spark, stored):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.ranked_documents(stored([]), items).collect() == []
    assert lexical_search.ranked_documents(stored(DOCS), items.limit(0)).collect() == []
