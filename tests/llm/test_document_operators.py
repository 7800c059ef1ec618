"""Document operators against brute force, exact round trips and known results."""

import itertools

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelcast.llm import edit_fingerprints, language_id, mixing, sharding, simhash, token_files
from parcelcast.llm.range_coder import decode_block, encode_block


def test_mix_reaches_capped_targets(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 1)] * 30 + [("b", 1)] * 400 + [(None, 1)] * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs, F.col("size"))
    found = {r["source"]: (r["target"], r["taken"]) for r in mixed.groupBy("source").agg(
        F.max("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()}
    # Source a stops at three times its size; b and null share the rest two to one.
    expected = {"a": 90, "b": 740 * 2 / 3, None: 740 / 3}
    for source, target in expected.items():
        assert abs(found[source][0] - target) < 1e-6 and abs(found[source][1] - target) <= 1


def test_mix_keeps_odd_rows_and_empty_tables(odd_docs):
    mixed = mixing.mix_sources(odd_docs, mixing.word_count(F.col("text")))
    assert mixed.count() == odd_docs.count() and mixed.columns.count("copies") == 1
    assert mixing.mix_sources(odd_docs.limit(0), mixing.word_count(F.col("text"))).count() == 0


def test_minimax_cuts_match_brute_force():
    random = np.random.default_rng(1)
    for _ in range(30):
        sizes = random.integers(0, 20, 8)
        starts = sharding.minimax_cuts(sizes, 3)
        worst = max(int(part.sum()) for part in np.split(sizes, starts[1:]))
        best = min(max(int(sizes[:a].sum()), int(sizes[a:b].sum()), int(sizes[b:].sum()))
                   for a, b in itertools.combinations_with_replacement(range(9), 2))
        assert worst == best and len(starts) <= 3


def test_shards_hold_copies_together_with_gapless_slots(odd_docs):
    rows = sharding.assign_shards(odd_docs, 3).collect()
    assert len(rows) == odd_docs.count()
    assert len({r["shard"] for r in rows if r["doc_id"] in (1, 2)}) == 1
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(odd_docs.limit(0), 3).count() == 0


def test_shards_stay_even_beside_one_large_group_of_copies(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, repeat('x', 64), sha2(string(id), 256)) AS text")
    sizes = {r["shard"]: r["n"] for r in sharding.assign_shards(docs, 6).groupBy("shard").agg(F.count("*").alias("n")).collect()}
    assert sorted(sizes) == list(range(6)) and 1000 <= sizes.pop(5) <= 1005
    assert all(390 <= n <= 410 for n in sizes.values())


def test_simhash_links_match_brute_force():
    random = np.random.default_rng(2)
    base = random.integers(0, 2**63, 60, dtype=np.uint64)
    near = base.copy()
    for flips in range(6):
        near[flips::6] ^= np.array([sum(1 << int(b) for b in random.choice(64, flips, replace=False)) for _ in near[flips::6]],
                                   dtype=np.uint64)
    values = np.unique(np.concatenate([base, near]))
    found = [simhash.links_in_slice(values, part, 3, 4) for part in range(8)]
    a, b = simhash.local_roots(*map(np.concatenate, zip(*found)))
    near_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
    c, d = simhash.local_roots(values[near_pairs[:, 0]], values[near_pairs[:, 1]])
    assert dict(zip(a.tolist(), b.tolist())) == dict(zip(c.tolist(), d.tolist()))


def test_near_duplicate_groups_of_odd_rows(odd_docs):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 3, 8: 8, 9: 9}
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_edit_fingerprints_follow_edits(odd_docs):
    text = " ".join(f"w{i * i % 7919}" for i in range(900))
    one, few, other = edit_fingerprints.edit_fingerprints([text, text[:900] + "?" + text[901:1500] + text[1502:], text[::-1]])
    assert edit_fingerprints.likeness(one, one) == 1
    assert edit_fingerprints.likeness(one, few) > 0.8 > 0.3 > edit_fingerprints.likeness(one, other)
    groups = {r["doc_id"]: r["group_id"] for r in edit_fingerprints.similar_documents(odd_docs).collect()}
    assert groups[2] == 1 and groups[4] == 3 and groups[5] == 5 and len(groups) == 9


def test_edit_fingerprints_sample_very_long_texts_throughout():
    letters = np.random.default_rng(5).integers(97, 123, (2, 6_000_000), dtype=np.uint8)
    one, other = (row.tobytes().decode() for row in letters)
    halves = one[:3_000_000] + other[3_000_000:]
    prints = edit_fingerprints.edit_fingerprints([one, other, halves, one[:5_999_000], one[:3_000_000]])
    assert all(50 < len(p[2:].replace("-", "")) < 150 for p in prints)
    likeness = [edit_fingerprints.likeness(prints[0], p) for p in prints]
    assert likeness[1] < 0.15 < likeness[4] < 0.7 and 0.15 < likeness[2] < 0.7 and likeness[3] > 0.95


def test_similar_documents_meet_in_crowds_and_beyond_the_first_segment(spark):
    random = np.random.default_rng(8)

    def letters(n):
        return random.integers(97, 123, n, dtype=np.uint8).tobytes().decode()

    opening, long = letters(1400), letters(200_000)
    texts = [opening + letters(600) for _ in range(150)]
    texts += [t[:1900] + letters(100) for t in texts]
    texts += [long, letters(16_000) + long[16_000:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in edit_fingerprints.similar_documents(docs, min_likeness=0.85).collect()}
    assert sum(groups[i] == groups[i + 150] for i in range(150)) >= 140 and len({groups[i] for i in range(150)}) > 100
    assert groups[300] == groups[301] == 300


def test_range_coder_round_trips():
    random = np.random.default_rng(3)
    for count in (0, 1, 63, 130, 5000):
        for ids in (random.integers(0, 50_000, count), np.full(count, 49_999), np.minimum(random.zipf(1.3, count), 49_999)):
            assert (decode_block(encode_block(ids, 50_000)) == ids).all()


def test_token_files_hold_the_tokenizer_ids(spark, odd_docs, tokenizers, tmp_path):
    with open(f"{tokenizers}/{token_files.TOKENIZER_FILE}", "rb") as file:
        definition = file.read()
    token_files.write_token_files(odd_docs, str(tmp_path / "ids"), definition)
    read = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_buffer(definition), 0
    for row, doc in zip(read, odd_docs.orderBy("doc_id").collect(), strict=True):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (row["key"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc["doc_id"], start, ids)
        start += len(ids)


def test_words_encoded_together_have_the_tokenizer_ids(tokenizers, monkeypatch):
    with open(f"{tokenizers}/{token_files.TOKENIZER_FILE}", "rb") as file:
        encoder = token_files.WordEncoder(file.read())
    # Made up: marks after letters that are more than one when small, added tokens, marks that join a letter.
    texts = ["'İ.", "Ab,.! ab! ab", "", None, "it's' <|endoftext|>. e\u0301. É***", "a  b\n\tc. 12,5.", "ſ. µº, 中文。"]
    monkeypatch.setattr(token_files, "CHARS_AT_ONCE", 10)
    found = [ids for portion in token_files.in_portions(texts) for ids in encoder.encode(portion)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_languages_are_told_apart(spark, odd_docs):
    words = {"en": "the and with this from have thing which".split(), "de": "der und mit dies von haben sache welche".split()}
    random = np.random.default_rng(4)
    docs = spark.createDataFrame([(i, " ".join(random.choice(words[lang], 60)), lang) for i in range(40) for lang in words],
                                 "doc_id long, text string, lang string")
    known = language_id.sample_dictionaries(docs.where("doc_id < 30"))
    judged = language_id.identify_languages(docs.where("doc_id >= 30"), known).collect()
    assert all(r["lang_pred"] == r["lang"] and not r["lang_rejected"] for r in judged)
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(odd_docs, known).collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {3, 4, 7, 8}
