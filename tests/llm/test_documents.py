"""Text jobs against plain-Python versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from easel.llm import decontaminate, exact_duplicates, line_duplicates, near_duplicates, packing, personal_data, repeated_passages
from easel.llm.components import components
from easel.llm.staging import MARKS, Stages, is_set, marks

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(WORDS)
#: Invented rows: nulls, empty texts, copies, near copies, one very long text, odd spacing.
TEXTS = [
    None, "", " \n\t", "One", "one", "É É", "é é", LONG, LONG.upper(), " ".join(WORDS[:55] + ["x"]), " ".join(["y", *WORDS[3:], "z"]),
    "a heading\n" + LONG + "\nlast words of this one text", "start\n" + LONG + " more", "ab " * 20_000, "two  spaces and more", "\U0001f600 " + LONG,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_shingles string, kept int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def word_sets(text, k):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(UPPER))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else ({tuple(words)} if words else set())


def near(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_match_brute_force(docs, k):
    sets = [word_sets(t, k) for t in TEXTS]
    component = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if near(sets[i], sets[j]):
                a, b = component[i], component[j]
                component = [min(a, b) if c in (a, b) else c for c in component]
    got = {tuple(r) for r in near_duplicates.near_duplicates(docs, words=k).collect()}
    assert got == {(i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, component, strict=True))}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b")
    assert {r["component"] for r in components(links, Stages(spark, "test")).collect()} == {0}


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, lambda text: exact_duplicates.sha256(text).substr(1, 1)])
def test_exact_duplicates_even_when_digests_collide(spark, docs, scratch, digest):
    docs.write.parquet(f"{scratch}/docs")
    plain = [(t or "").translate(UPPER) for t in TEXTS]
    want = set()
    for i, t in enumerate(plain):
        same = [j for j, u in enumerate(plain) if u == t]
        want.add((i, max(same), len(same), i == max(same), hashlib.sha256(t.encode()).hexdigest()))
    assert {tuple(r) for r in exact_duplicates.exact_duplicates(spark, f"{scratch}/docs", digest).collect()} == want


def test_similar_lines_match_brute_force(docs):
    lines = [((i, n), word_sets(x, 5)) for i, t in enumerate(TEXTS) for n, x in enumerate((t or "").split("\n"))]
    want = {a for a, s in lines if any(b < a and near(s, r) for b, r in lines)}
    assert {tuple(r) for r in line_duplicates.similar_lines(docs).collect()} == want
    cut = {r["doc_id"]: r for r in line_duplicates.without_similar_lines(docs).collect()}
    assert cut[11]["text"] == "a heading\nlast words of this one text" and cut[0]["text"] is None and len(cut) == len(TEXTS)


def test_repeated_short_lines_go(spark):
    # Made-up menu lines, each followed by other words.
    docs = spark.createDataFrame([(1, "Home\nabout us\n\nred green"), (2, "home\nblue\nAbout us\n\nus about"), (3, "x\nabout us")], "doc_id long, text string")
    assert dict(line_duplicates.without_similar_lines(docs).select("doc_id", "text").collect()) == {1: "Home\nabout us\n\nred green", 2: "blue\n\nus about", 3: "x"}


def test_benchmark_matches_planted_items(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[10:40])), (2, "not in any of the texts at all"), (3, None), (4, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert got == {(i, 1) for i, t in enumerate(TEXTS) if " ".join(WORDS[10:40]) in (t or "").translate(UPPER)}
    assert decontaminate.benchmark_matches(docs, items.where("false")).count() == 0


def test_documents_shorter_than_the_benchmark_item(spark):
    docs = spark.createDataFrame([(1, " ".join(WORDS[:-1])), (2, " ".join(WORDS[:20])), (3, LONG)], "doc_id long, text string")
    items = spark.createDataFrame([(7, LONG)], "item_id long, text string")
    assert {r["doc_id"] for r in decontaminate.benchmark_matches(docs, items).collect()} == {1, 3}


def test_benchmark_search_finds_every_passage_near_the_threshold():
    # Made-up passages with one word changed: 45 of 55 different shingles are common.
    items = [[f"a{i}_{j}" for j in range(54)] for i in range(1000)]
    texts = [" ".join(["before", *x[:25], "changed", *x[26:], "after"]) for x in items]
    weight = np.ones(line_duplicates.BUCKETS, np.int64)
    index = decontaminate.Index([" ".join(x) for x in items], 5, weight)
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    found = [r for out in decontaminate._search(index, list(range(1000)), 5, 0.8, weight)(iter([batch])) for r in out.to_pylist()]
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(1000)}


def test_repeated_passages_match_brute_force(docs):
    texts = [(t or "").encode() for t in TEXTS]
    count = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    got = {r["doc_id"]: r for r in repeated_passages.repeated_passages(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        gone = np.zeros(len(t), bool)
        for s in range(len(t) - 199):
            if count[t[s : s + 200]] > 1:
                gone[s : s + 200] = True
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert sum(r["end"] - r["start"] for r in got[i]["removed"]) == gone.sum()


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs, packing.default_tokenizer(), size=64, keep_ids=True).collect()
    ids: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        piece = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(ids.setdefault(r["doc_id"], [])) and r["length"] == len(piece) and r["ids_crc32"] == zlib.crc32(r["ids"])
        ids[r["doc_id"]] += piece
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END] for i, t in enumerate(TEXTS)}
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64 and set(ends) == set(range(len(ends)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_the_file(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    encode, draw = packing.encoder(path), np.random.default_rng(3)
    mixed = ["".join(draw.choice(list("ab '\n\t.1sd\u00e9\r-<|\u00a0\u4e2d\u0663"), 40)) for _ in range(500)]
    for text in ["", "<|endoftext|>", "it's IT'S 'll", " " * 900 + "x", "ab" * 900, *mixed]:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


#: Invented identifiers; the card number is a public test number.
PERSONAL = [
    None, "", "a@b.c_d@e.f g@h", "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.3.4 é1.2.3.255", "4111 1111 1111 1111 4111-1111-1111-1111-4 4111111111111111",
    "+1 (017) 555-7713 +1234567890 + 12", "x" * 3000 + "@a.b", "1" * 5000, "1 " * 5000, "\U0001f600 me@x.yz +44 20 7946 0958)", ".@a.b.", "+1 2 3 4 5 6 7 8 9 . ( ",
]
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_identifiers_match_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(x) for x in r["found"]] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {i: [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, t or "") if is_valid(k, m[0])] for i, t in enumerate(PERSONAL)}


def test_words_that_give_an_identifier_away_are_spans(spark):
    texts = [f"note {c}{c}{c}{c} from captain me@ship.example about {c}{c}{c}{c}" for c in "abcdef"] + ["some note about nothing"] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    clean = docs.join(found, "doc_id").select("doc_id", personal_data.sanitised(docs.text, found.found).alias("text")).where("doc_id = 0").first()
    assert clean["text"] == "note aaaa <term> <term> <email> about aaaa"


def test_rare_identifiers_and_far_or_short_words(spark):
    # Invented people and addresses; each identifier stands in a single document.
    texts = ["Lee wrote this. " + "some note about nothing " * 30 + "mail a.b@ship.example or lee", "Oddname at +44 20 7946 0958"] + ["some note about nothing or this mail at"] * 2000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    clean = dict(docs.join(found, "doc_id").where("doc_id < 2").select("doc_id", personal_data.sanitised(docs.text, found.found)).collect())
    assert clean == {0: "<term> <term> this. " + "some note about nothing " * 30 + "mail <email> or <term>", 1: "<term> at <phone>"}


def test_empty_tables(nothing):
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert line_duplicates.without_similar_lines(nothing).count() == 0
    assert repeated_passages.repeated_passages(nothing).count() == 0
    assert packing.pack_documents(nothing, packing.default_tokenizer()).count() == 0
    assert personal_data.find_personal_data(nothing).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.count() > 0.9 * docs.count()
    assert corpus_pipeline.run(spark, folder).where("length > 2048").count() == 0


def test_an_earlier_count_of_removed_lines_is_replaced(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 7), (2, "a b c d e f", 7)], "doc_id long, text string, lines_removed int")
    assert sorted(map(tuple, line_duplicates.without_similar_lines(docs).collect())) == [(1, "a b c d e f", 0), (2, "", 1)]


def test_benchmark_items_with_repeated_passages(spark):
    """An item that says one passage many times is found where most of its text stands."""
    refrain, rest = " ".join(f"refrain{i}" for i in range(8)), [f"word{i}" for i in range(30)]
    item = " ".join([refrain] * 6 + rest)
    docs = spark.createDataFrame([(1, "before it " + " ".join([refrain] * 6 + rest[:26]) + " after it"), (2, refrain)], "doc_id long, text string")
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 5)]


def test_few_rows_reach_the_driver_for_a_bit_map(spark, monkeypatch):
    ids = spark.range(300_000).toDF("doc_id")
    received = []
    for name in ("toPandas", "toArrow"):
        def counted(df, fetch=getattr(type(ids), name)):
            found = fetch(df)
            received.append(len(found))
            return found
        monkeypatch.setattr(type(ids), name, counted)
    bits = marks(ids, "doc_id")
    assert sum(received) <= MARKS // 64
    places = np.array([r[0] for r in ids.limit(500).selectExpr(f"pmod(hash(doc_id), {MARKS})").collect()])
    assert is_set(bits, places).all() and np.unpackbits(bits).sum() <= 300_000
