"""Column types found in CSV files written for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.plans.ingest import load_undeclared_exports
from basketry.sources.inference import inferred_types

CASES = {
    "bigint": ["1", "+2", "-3", "007", '"12"', "9223372036854775807"],
    "double": ["1", "9223372036854775808", "2.0", "-1.5E-3", "NaN", "-Infinity", '"1e5"'],
    "timestamp": ["2010-12-01 08:26:00", "2012-02-29 23:59:59"],
    "string": ["1", "x"],
}
# One value in the last row that makes the column's type a wider one.
SPOILED = [
    ("bigint", "1.0", "double"), ("bigint", '""', "string"), ("bigint", " 4", "string"), ("bigint", "٣", "string"),
    ("double", "1.", "string"), ("double", ".5", "string"), ("double", "1d", "string"), ("double", "nan", "string"),
    ("timestamp", "2010-02-30 00:00:00", "string"), ("timestamp", "2010-1-05 00:00:00", "string"), ("timestamp", "7", "string"),
]


def write(folder, columns: dict[str, list[str]]) -> str:
    folder.mkdir()
    height = max(map(len, columns.values()))
    rows = zip(*(own + [""] * (height - len(own)) for own in columns.values()))
    (folder / "part.csv").write_text("\n".join([",".join(columns), *map(",".join, rows)]) + "\n")
    return str(folder)


def types(spark, path: str) -> list[str]:
    return [r.inferred_type for r in inferred_types(spark, path).orderBy("position").collect()]


def test_narrowest_type_that_all_values_fit(spark, tmp_path):
    assert types(spark, write(tmp_path / "a", CASES | {"nothing": []})) == [*CASES, "string"]


def test_one_value_changes_the_type(spark, tmp_path):
    columns = {f"c{i}": ([""] * 30 + CASES[kind] * 5)[-30:] + [odd] for i, (kind, odd, _) in enumerate(SPOILED)}
    assert types(spark, write(tmp_path / "a", columns)) == [wider for *_, wider in SPOILED]


def test_exports_are_stored_under_their_types(spark, tmp_path):
    a = write(tmp_path / "a", {"id": ["1", ""], "at": ["2010-12-01 08:26:00", ""], "note": ['"a ""b"", c"', '""']})
    b = write(tmp_path / "b", {"id": ["1.5"], '"id"': ["x"]})
    found = load_undeclared_exports(spark, {"first": a, "second": b}, str(tmp_path / "out")).collect()
    assert sorted((r.source, r.position, r.inferred_type) for r in found) == [
        ("first", 1, "bigint"), ("first", 2, "timestamp"), ("first", 3, "string"), ("second", 1, "double"), ("second", 2, "string"),
    ]
    stored = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "first")).collect()]
    assert sorted(stored, key=str) == sorted([(1, dt.datetime(2010, 12, 1, 8, 26), 'a "b", c'), (None, None, "")], key=str)


@pytest.mark.parametrize("rows", [[], ["7"]])
def test_short_files(spark, tmp_path, rows):
    assert types(spark, write(tmp_path / "a", {"id": rows})) == ["bigint" if rows else "string"]
