import datetime as dt

from auditlens.operators import graphs


def test_creation_chains_roots_depths_and_cycles(spark):
    rows = [
        ("u1", "admin"),
        ("u2", "u1"),
        ("u3", "u2"),
        ("c1", "c2"),
        ("c2", "c1"),
        ("t1", "c1"),
        ("n1", None),
    ]
    lifecycle = spark.createDataFrame(rows, "user_name string, creator string")
    got = {r.user_name: (r.root, r.depth) for r in graphs.creation_chains(lifecycle).collect()}
    assert got == {
        "u1": ("admin", 1),
        "u2": ("admin", 2),
        "u3": ("admin", 3),
        "c1": (None, None),
        "c2": (None, None),
        "t1": (None, None),
        "n1": (None, 1),
    }
