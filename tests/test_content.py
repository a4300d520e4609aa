"""Types learned from texts, and tables compared by content."""

from __future__ import annotations

import random
from shopmart.operators.content import content_differences

KINDS = {
    "flag": (["true", "False", None], "boolean"),
    "count": (["1", "-20", "+3"], "bigint"),
    "gappy": ([None, "12", None], "bigint"),
    "big": (["9223372036854775808", "1", None], "decimal(19,0)"),
    "price": (["007.50", "-12.125", "3"], "decimal(5,3)"),
    "part": (["0.5", "0.25", "-0.0"], "decimal(2,2)"),
    "long": (["1" * 38 + ".5", "1", "2"], "string"),
    "point": (["1.", "2", "3"], "string"),
    "day": (["2024-01-01", None, None], "string"),
    "mixed": (["1", "true", None], "string"),
    "blank": ([" 1", "1", "1"], "string"),
    "empty": ([None, None, None], "string"),
}


def test_differences_equal_a_direct_comparison(spark):
    draw = random.Random(8)

    def table(rows):
        return spark.createDataFrame(
            [(k, *v, k) for k, v in rows.items()], "id long, a string, b int, seen long"
        )

    true = {k: (draw.choice(["x", "y", None]), draw.choice([1, None])) for k in range(-500, 4000)}
    for share in (0, 0.001, 0.02, 0.4):
        copy = {}
        for key, value in true.items():
            if draw.random() >= share:
                copy[key] = value
            elif draw.random() < 0.5:
                copy[key] = (draw.choice(["x", None]), draw.choice([1, None]))
        copy |= {9000 + k: ("z", 1) for k in range(int(share * 1000))}
        expected = {}
        for key in true.keys() | copy.keys():
            if key not in copy:
                expected[key] = ("missing", [])
            elif key not in true:
                expected[key] = ("extra", [])
            elif true[key] != copy[key]:
                names = [n for n, a, b in zip("ab", true[key], copy[key]) if a != b]
                expected[key] = ("changed", names)
        found = content_differences(table(true), table(copy), "id", ("seen",), ranges=512)
        assert {r.key_value: (r.difference, r.columns) for r in found.collect()} == expected


def test_empty_tables_have_no_differences(spark):
    none = spark.createDataFrame([], "id long, a string")
    one = spark.createDataFrame([(5, None)], "id long, a string")
    assert content_differences(none, none, "id").count() == 0
    assert [r.difference for r in content_differences(none, one, "id").collect()] == ["extra"]
