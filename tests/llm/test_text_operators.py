"""Operators on texts against brute force, on small rows with nulls, copies and odd texts."""

import collections
import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from aeflow.llm import common, jaccard_join, mixing, piece_encoding, quality, sentence_spans, sharding, substring_dedup, token_files
from aeflow.llm.elias_fano import MonotoneList

WORDS = ["river", "stone", "Cloud", "amber,", "quiet", "north", "lantern.", "é", "harbor", "violet"]


def prose(seed: int, n: int) -> str:
    """Random words, made up for the test."""
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[a]}{b}" if b % 3 else WORDS[a] for a, b in zip(rng.integers(0, 10, n), rng.integers(0, 90, n)))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    near = base.replace(base.split()[150], "changed")
    return [base, near, base, prose(2, 120), prose(3, 80) + "\n" + prose(2, 120), None, "", " \t\n", "one two", "One  two", "x" * 900, "ab" * 450, "Q" * 200, prose(4, 4000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 7, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, key string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def expected_groups(texts):
    """Shingle set of each text, and for each the first text that links reach, by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return sets, [group.index(g) for g in group]


def test_large_unrelated_sets_do_not_meet():
    """Similar large sets share signatures; others share none, so their number does not square the work."""
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 64, 7000, np.uint64)) for _ in range(40)]
    sets.append(np.unique(np.concatenate((sets[0][:6300], rng.integers(0, 1 << 64, 700, np.uint64)))))
    found, owner = jaccard_join.signatures(np.concatenate(sets), np.cumsum([len(s) for s in sets]), 80)
    owners = collections.defaultdict(set)
    for signature, one in zip(found.tolist(), owner.tolist()):
        owners[signature].add(one)
    assert {tuple(sorted(o)) for o in owners.values() if len(o) > 1} == {(0, 40)}


def test_jaccard_join_finds_every_link(docs, texts):
    sets, groups = expected_groups(texts)
    got = by_id(jaccard_join.similar_documents(docs, percent=85, shingle_words=4))
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == groups


def test_jaccard_join_compares_loose_groups_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    rng = np.random.default_rng(5)
    texts = []
    for i in range(60):  # versions of one text; some pairs are just similar enough and others are not
        words = prose(9, 300).split()
        for at in rng.integers(0, 300, 3 + i % 5):
            words[at] = f"changed{i}"
        texts.append(" ".join(words))
    sets, groups = expected_groups(texts)
    assert 1 < len(set(groups)) < len(texts)
    got = by_id(jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent=85, shingle_words=4))
    assert [got[i]["component_id"] for i in range(len(texts))] == groups


def test_fingerprint_of_many_links(spark):
    links = spark.range(18_000_000).selectExpr("id + 1 hi", "id lo")
    assert common._fingerprint(links)[0] == 18_000_000


@pytest.mark.parametrize("popular", [0, 3000])
def test_substring_removal_equals_brute_force(docs, texts, popular, monkeypatch):
    monkeypatch.setattr(substring_dedup, "POPULAR_PIECES", popular)
    data = [(t or "").encode() for t in texts]
    count = collections.Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    got = by_id(substring_dedup.remove_repeated_strings(docs))
    for i, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if count[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert got[i]["n_removed"] == gone.sum() and bytes(got[i]["kept"]) == bytes(b for b, g in zip(t, gone) if not g)


def test_repeated_words_and_lines(spark):
    rows = [(1, "a b c x a b c"), (2, "a a a a"), (3, None), (4, "q\nq\n \nq r"), (5, "a b")]
    got = by_id(quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'h' source")))
    assert {i: (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) for i, r in got.items()} == {1: (7, 6, 0), 2: (4, 4, 0), 3: (0, 0, 0), 4: (4, 0, 1), 5: (2, 0, 0)}


def test_boilerplate_goes_but_its_first_document_stays(spark):
    line = "Subscribe to our letter for more " * 12
    rows = [(i, f"{prose(100 + i, 60)}\n{line}" if i else f"{prose(100, 70)}\n{line}", "h") for i in range(6)]
    got = by_id(quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_line_documents=3))
    assert sum(r["n_removed_words"] == 0 for r in got.values()) == 1


def test_menus_of_many_lines_are_boilerplate_but_copies_count_once(spark):
    menu = "\n".join(prose(400 + k, 7) for k in range(20))
    pages = [(i, f"{menu}\n{prose(200 + i, 50)}", "menus") for i in range(30)]
    copies = [(100 + i, prose(300, 90), "copies") for i in range(30)]
    rows = spark.createDataFrame(pages + copies, "doc_id long, text string, source string")
    got = by_id(quality.judge_documents(rows, max_line_documents=25))
    assert [i for i in range(30) if got[i]["kept"]] == [0]
    assert all(got[i]["n_removed_words"] == 20 * 7 for i in range(1, 30))
    assert all(got[100 + i]["kept"] for i in range(30))


def test_first_passage_stays_and_later_ones_go(spark):
    passage = " ".join(f"{prose(50 + k, 12)} end." for k in range(5))
    rows = [(2, f"Start here now. {passage} {prose(60, 20)}."), (1, passage), (3, None), (4, prose(61, 40))]
    got = by_id(sentence_spans.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[1]["text"] == passage and got[4]["n_removed"] == 0 and got[3]["text"] == ""
    assert got[2]["n_removed"] >= 5 and "end." not in got[2]["text"]


def test_passages_of_few_or_long_sentences_are_found(spark):
    plain = lambda seed, n: prose(seed, n).replace(",", "").replace(".", "")
    long, run_on, two = plain(70, 200), plain(71, 90), f"{plain(72, 26)}. {plain(73, 26)}. "
    texts = [long, long, plain(74, 20), plain(74, 20), f"{plain(75, 45)} {run_on} {plain(76, 45)}", f"{plain(77, 70)} {run_on} {plain(78, 50)}"]
    texts += [f"One. {two}{plain(79, 9)}.", f"Another. {two}{plain(80, 9)}.", "once more " * 60, "once more " * 60, "one two", "one two"]
    got = by_id(sentence_spans.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert all("".join(sentence_spans.sentences(t)) == t for t in texts)
    assert [got[i]["text"] == texts[i] for i in (0, 2, 4, 6, 10, 11)] == [True] * 6
    assert [got[i]["text"] for i in (1, 3, 9)] == [""] * 3
    assert 50 <= len(texts[5].split()) - len(got[5]["text"].split()) <= 90
    assert got[7]["text"] == f"Another. {plain(80, 9)}."


def test_mix_comes_near_its_targets(docs, spark):
    rows = [(i, prose(i, 50 + i), f"s{i % 4}") for i in range(200)] + [(900, None, None)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = collections.Counter()
    for r in got:
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    for r in got:
        assert abs(taken[r["source"]] - r["target"]) <= 2 * mixing.BLOCK_WORDS
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_hold_the_mixture(docs, spark):
    rows = [(i, str(i), "big" if i % 4 else "small") for i in range(400)]
    got = sharding.interleaved_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=7).collect()
    for k in range(7):
        shard = [r for r in got if r["shard"] == k]
        assert sorted(r["slot"] for r in shard) == list(range(len(shard))) and len(shard) in (57, 58)
        assert abs(sum(r["source"] == "small" for r in shard) - len(shard) / 4) <= 1
    assert sharding.interleaved_shards(docs).count() == docs.count()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{tmp_path}/ids", path, end_id=2)
    got, start = by_id(token_files.read_token_files(spark, f"{tmp_path}/ids")), 0
    for i, t in enumerate(texts):
        ids = [*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 2]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_monotone_lists_give_every_number_back():
    for values in ([], [0], [0, 0, 7], [1, 1 << 40], np.cumsum(np.arange(3000) % 91)):
        coded, _ = MonotoneList.from_bytes(memoryview(MonotoneList.of(np.array(values, np.int64)).to_bytes()))
        assert coded.values().tolist() == list(values) == [coded[i] for i in range(len(coded))]


def test_pieces_equal_the_sentencepiece_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL)
    coded = piece_encoding.encode_texts(docs, path)
    assert all(r["parity"] and r["decodes"] for r in coded.collect())
    back = by_id(piece_encoding.decode_ids(coded, path))
    assert [back[i]["text"] for i in range(len(texts))] == [t or "" for t in texts]
    assert hashlib.sha256(back[0]["text"].encode()).digest() == hashlib.sha256(texts[0].encode()).digest()
