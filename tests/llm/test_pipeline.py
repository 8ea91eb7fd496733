"""Stages of the corpus pipeline on small tables."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import corpus_pipeline
from hourvault.llm import exact_copies

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_exact_copies_are_spread_over_shards_and_looked_up(spark, monkeypatch):
    merged = []

    def merge(index, groups, shards, real=exact_copies.merge_with_index):
        merged.append((index.count(), shards))
        return real(index, groups, shards)

    monkeypatch.setattr(exact_copies, "SHARD_DIGESTS", 4)
    monkeypatch.setattr(exact_copies, "merge_with_index", merge)
    docs = spark.createDataFrame([(i, f"text {i % 30}", "en", "src1", 7) for i in range(40)] + [(None, "x", "en", "src1", 1)],
                                 DOCS)
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "").collect()
    dropped = set(range(40)) - {r["doc_id"] for r in kept}
    assert len(dropped) == 10 and len({i % 30 for i in dropped}) == 10
    assert {r["doc_id"] for r in kept} == {None, *range(40)} - dropped
    digests = exact_copies.text_digests(docs)
    assert exact_copies.duplicate_groups(digests.limit(0), digests).count() == 41
    (indexed, shards), (_, without_history) = merged
    assert indexed > 1 and shards > 4 and without_history == 31 // 4 + 1


def test_documents_without_a_label_stay_and_get_one(spark):
    # two made-up languages
    words = {"aa": "kato miru toka ruka mito", "bb": "schung verkeit ungver keitsch"}
    rows = [(i, f"{words[k]} {i}", k if i < 60 else None, "src1", 9) for i in range(80) for k in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (80, "12 !", None, "src1", 4), (81, None, "aa", "src1", 0)], DOCS)
    labelled = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {r["doc_id"]: r["lang"] for r in labelled} == {i: ("aa", "bb")[i % 2] for i in range(80)}
    bare = corpus_pipeline.identify_language(spark, docs.where("lang IS NULL"), "").collect()
    assert {r["doc_id"]: r["lang"] for r in bare} == dict.fromkeys(range(60, 80))


def test_labelled_documents_are_read_too(spark):
    # two made-up languages; documents 3 and 4 have the other one's label, and nothing can be learned of "cc"
    words = {"aa": "kato miru toka ruka mito", "bb": "schung verkeit ungver keitsch"}
    rows = [(i, f"{words[k]} {i}", {3: "aa", 4: "bb"}.get(i, k), "src1", 9) for i in range(80) for k in [("aa", "bb")[i % 2]]]
    kept_out = next(i for i in range(80, 200) if zlib.crc32(str(i).encode()) % 5 == 0)
    docs = spark.createDataFrame([*rows, (kept_out, "olum erat", "cc", "src1", 9)], DOCS)
    labelled = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert labelled == {i: ("aa", "bb")[i % 2] for i in range(80)} | {kept_out: "cc"}


def test_mixture_keeps_chosen_documents_without_an_id(spark):
    rows = [(None if i % 2 else i, f"river stone cloud number {i}", "en", "src1", 9) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = [r["doc_id"] for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert 175 <= len(kept) <= 185
    assert 80 <= kept.count(None) < 100


def test_rows_that_share_an_id_are_judged_apart(spark):
    text = "river stone cloud tree lemon ash " * 4
    rows = [(1, text), (1, "something else entirely under the same id"), (1, text), (None, text), (None, "no id here"), (2, "x")]
    docs = spark.createDataFrame([(i, t, "en", "src1", 7) for i, t in rows], DOCS)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert sorted(r["text"] for r in stage(spark, docs, "").collect()) == sorted({t for _, t in rows})


def test_all_stages_turn_documents_into_sequences(spark, tmp_path):
    # two made-up languages; ids 0 to 9 are copied exactly, 10 to 19 with one word changed
    words = {"aa": "kato miru toka ruka mito sora", "bb": "schung verkeit ungver keitsch enlich berzu"}
    rng = random.Random(3)
    texts = [(lang, " ".join(rng.choice(words[lang].split()) + str(rng.randrange(99)) for _ in range(60)))
             for lang in ("aa", "bb") * 50]
    texts += texts[:10] + [(lang, text.rsplit(" ", 1)[0] + " other") for lang, text in texts[10:20]] + [("aa", None), ("aa", "1 !")]
    spark.createDataFrame([(i, t, lang, f"src{i % 4}", 7) for i, (lang, t) in enumerate(texts)], DOCS).write.parquet(
        f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in packed}
    assert 85 <= len(ids) <= 95 and not ids & {120, 121}
    assert all(len(ids & {i, i + 100}) <= 1 for i in range(20))
    places = defaultdict(list)
    for r in packed:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in places.values():
        assert [start for start, _ in sorted(pieces)] == [0, *accumulate(n for _, n in sorted(pieces))][:-1]
        assert sum(n for _, n in pieces) <= 2048
