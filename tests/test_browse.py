"""Browse operators on a small hand-made catalogue with the awkward cases."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from easel.operators import browse
from easel.operators.credits import artist_credit_counts
from easel.schemas import ARTWORKS_DDL, struct_type


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "c", ""]), min_size=1, max_size=40))
def test_pages_partition_each_listing(spark, categories):
    schema = struct_type(ARTWORKS_DDL)
    base = {f.name: None for f in schema.fields}
    data = [dict(base, id=f"{i % 7:02d}", category=c, seq=i, present=[]) for i, c in enumerate(categories)]
    df = spark.createDataFrame(data, schema)
    rows = browse.page_index_category(df).collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.category, []).append(r)
    for cat, members in by_cat.items():
        members.sort(key=lambda r: (r.page, r.pos))
        assert [(r.id, r.seq) for r in members] == sorted((r.id, r.seq) for r in members)
        assert [((k // 10) + 1, (k % 10) + 1) for k in range(len(members))] == [(r.page, r.pos) for r in members]
    assert len(rows) == len(categories)


def test_field_or_default(spark):
    from pyspark.sql import functions as F

    from easel.functions import field_or_default

    # Made-up profile bodies: key absent, present as null, present as empty text.
    df = spark.createDataFrame([('{"name":"x"}',), ('{"biography":null}',), ('{"biography":""}',)], "b string")
    got = [r.v for r in df.select(field_or_default(F.col("b"), "biography", "none").alias("v")).collect()]
    assert got == ["none", None, ""]


def test_page_flags_and_resource_links(spark):
    from pyspark.sql import functions as F

    from easel.functions import page_flags, resource_link

    pages = spark.createDataFrame([(None, 11), (1, 10), (2, 20), (2, 21), (2147483647, 5)], "page int, count long")
    assert [tuple(r.f) for r in pages.select(page_flags("page", "count").alias("f")).collect()] == [
        (True, False), (False, False), (False, True), (True, True), (False, True)]
    base = F.lit("https://api.example.invalid/api")
    links = spark.range(1).select(*[resource_link(base, kind, F.lit("x1")) for kind in ("profile", "similar", "artists")]).first()
    assert [link.removeprefix("https://api.example.invalid/api") for link in links] == ["/artists/x1", "/artworks/x1/similar", "/artists?artwork_id=x1"]
