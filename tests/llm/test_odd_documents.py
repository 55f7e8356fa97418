"""Stages on documents with missing, repeated and clashing ids, columns and texts, and the whole pipeline."""

import collections

import pytest

import corpus_pipeline
from aeflow.llm import jaccard_join, mixing, quality, sentence_spans, substring_dedup
from tests.llm.test_text_operators import prose

FIELDS = "doc_id long, text string, source string, n_chars int, _id string, row int, text_hash string, hash long, id int, size int"


def documents(spark, rows):
    """Documents (doc_id, text, source) with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, s, len(t or ""), "mine", 1, "x", 2, 3, 4) for i, t, s in rows], FIELDS)


def with_one_word_changed(text: str) -> str:
    words = text.split(" ")
    return " ".join([*words[:100], "changed", *words[101:]])


STAGES = [quality.good_documents, jaccard_join.one_of_each_group, substring_dedup.without_repeated_strings, mixing.mixed_documents]


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_columns_and_accept_empty_tables(spark, stage):
    docs = documents(spark, [(i, prose(i, 90), "a") for i in range(4)] + [(None, None, None), (None, "", "a")])
    got = stage(docs)
    assert got.columns == docs.columns
    assert all((r["_id"], r["row"], r["text_hash"], r["size"]) == ("mine", 1, "x", 4) for r in got.collect())
    assert {r["doc_id"] for r in got.collect()} >= {0, 1, 2, 3}
    assert stage(docs.limit(0)).count() == 0


def test_texts_under_one_id_are_told_apart(spark):
    a, b, near = prose(1, 300), prose(2, 300), with_one_word_changed(prose(1, 300))
    docs = documents(spark, [(1, a, "s"), (1, b, "s"), (None, near, "s"), (None, prose(3, 200), "s"), (None, prose(3, 200), "s")])
    got = [r["text"] for r in jaccard_join.one_of_each_group(docs).collect()]
    assert sorted(got) == sorted([a, b, prose(3, 200)])


def test_strings_go_from_documents_without_id(spark):
    passage = prose(5, 80)
    rows = [(None, f"{prose(6, 60)} {passage}", "s"), (7, f"{passage} {prose(7, 60)}", "s"), (7, prose(8, 60), "s")]
    got = [r["text"] for r in substring_dedup.without_repeated_strings(documents(spark, rows)).collect()]
    assert len(got) == 3 and not any(passage in t for t in got) and prose(8, 60) in got


def test_ten_thousand_equal_rows(spark):
    text = ". ".join(prose(k, 20) for k in range(20))
    docs = spark.range(10_000).selectExpr("cast(null as long) doc_id", f"'{text}' text")
    assert substring_dedup.remove_repeated_strings(docs).where("n_removed = n_bytes").count() == 10_000
    assert sentence_spans.remove_repeated_passages(docs).count() == 10_000


def test_a_megabyte_of_spaces(spark):
    text = "a" + " " * 1_000_000 + "b\n" + " " * 1_000_000
    got = quality.judge_documents(documents(spark, [(1, text, None)])).first()
    assert (got["n_words"], got["word_chars"], got["n_dup_lines"], got["base_failed"]) == (2, 2, 0, True)


def test_quality_counts_equal_brute_force(spark):
    texts = [prose(1, 80), "a b c " * 30, "# x | y\n# x | y\n\n\n$5", None, "é " * 55, "one\ttwo\x0bthree\nfour" * 20]
    got = {r["doc_id"]: r for r in quality.judge_documents(documents(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(grams)
        repeated = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_the_document_that_keeps_a_line_does_not_depend_on_partitions(spark):
    line = "Read more of our stories on the next page " * 8
    docs = documents(spark, [(90 - i, f"{prose(i, 60)}\n{line}", "h") for i in range(40)])
    for parts in (1, 7):
        got = quality.judge_documents(docs.repartition(parts), max_line_documents=5).where("n_removed_words = 0").collect()
        assert [r["doc_id"] for r in got] == [51]


def test_each_shard_takes_its_quota(spark):
    rows = [(i, prose(i, 40 + i % 50), f"s{i % 3}") for i in range(300)]
    docs = documents(spark, rows)
    taken = collections.Counter()
    for r in mixing.mix_sources(docs, shards=5).collect():
        assert r["taken"] == sum(p["words"] for p in r["parts"])
        taken.update({(r["source"], p["shard"]): p["words"] for p in r["parts"]})
    total = sum(taken.values())
    for source, share in (("s0", 1 / 6), ("s1", 2 / 6), ("s2", 3 / 6)):
        for shard in range(5):
            assert abs(taken[source, shard] - share * total / 5) <= 2 * mixing.BLOCK_WORDS


def test_pipeline_from_documents_to_ids(spark, tmp_path):
    base = prose(1, 400)
    rows = [(i, prose(100 + i, 200), f"s{i % 2}") for i in range(40)]
    rows += [(50, base, "s0"), (51, base, "s1"), (52, with_one_word_changed(base), "s0"), (60, "too short", "s1"), (61, None, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in got}
    assert ids <= {*range(40), 50} and len(ids) > 20
    assert all(r["parity"] and r["decodes"] and len(r["ids"]) == r["n_tokens"] > 0 for r in got)
