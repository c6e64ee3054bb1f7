"""Free-text dates as ranges of years, form by form."""

from __future__ import annotations

import pytest

from easel.functions import year_range
from easel.plans import catalog
from easel.sources import tables

READ = {
    "1907": (1907, 1907, False), "0000": (0, 0, False), " ca. 1900 ": (1900, 1900, True), "C.1900": (1900, 1900, True), "CA. 1900 - 1905": (1900, 1905, True),
    "1907-1910": (1907, 1910, False), "1555/1559": (1555, 1559, False), "1900 –　1901": (1900, 1901, False), "1900-1900": (1900, 1900, False),
    "1960s": (1960, 1969, False), "c. 1960S": (1960, 1969, True), "19th century": (1800, 1899, False), "1ST Century": (0, 99, False), "21th century\n": (2000, 2099, False),
}
UNREAD = [
    None, "", " ", "n.d.", "190", "19070", "1910-1907", "1907-10", "1907-1908-1909", "1907—1908", "1907--1908", "1965s", "1960 s", "1960s-1970s", "22nd century", "0th century",
    "01st century", "19th  century", "19 th century", "19th centuryx", "ca 1900", "ca. ca. 1900", "1900 ca.", "1900.", "١٩٠٠", "ca.", "-1900", "1907\n1908",
]


@pytest.mark.parametrize("codegen", ["true", "false"])
def test_every_form_and_near_misses(spark, codegen):
    rows = [(t, *v) for t, v in READ.items()] + [(t, None, None, None) for t in UNREAD]
    texts = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "i int, date string")
    spark.conf.set("spark.sql.codegen.wholeStage", codegen)
    try:
        found = texts.select("i", year_range("date").alias("y")).select("i", "y.*").collect()
    finally:
        spark.conf.unset("spark.sql.codegen.wholeStage")
    assert {rows[r.i][0]: tuple(r)[1:] for r in found} == {r[0]: r[1:] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_find_dates_that_share_a_year(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    dates = tables.artworks(spark, base).select("id", "seq", year_range("date").alias("y")).select("id", "seq", "y.*").collect()
    periods = tables.browse_requests(spark, base).where("facet = 'period'").select("*", year_range("value").alias("y")).collect()
    expected = {}
    for r in periods:
        page = 1 if r.page is None else r.page
        error = "bad_period" if r.value is not None and r.y.from_year is None else "bad_page" if page < 1 else None
        if error:
            expected[r.request_id] = (error, None, None, None, None)
            continue
        found = sorted((d.id, d.seq) for d in dates if r.value is not None and d.from_year is not None and d.from_year <= r.y.to_year and d.to_year >= r.y.from_year)
        expected[r.request_id] = (None, len(found), page * 10 < len(found), page > 1, found[page * 10 - 10 : page * 10])
    answers = catalog.browse_by_years(spark, base).collect()
    assert len(answers) == len(expected)
    assert {r.request_id: (*tuple(r)[1:5], None if r.results is None else [tuple(x) for x in r.results]) for r in answers} == expected
    assert any(r.results for r in answers)
