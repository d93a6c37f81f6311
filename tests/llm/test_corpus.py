"""Corpus operators against brute-force versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import Observation
from pyspark.sql import functions as F

from riskbook.llm import chat, fingerprints, language, lines, mixing, packing, passages, quality, simhash, vectors
from riskbook.llm.components import connected_components
from riskbook.llm.queries import documents_without_boilerplate, word_tokenizer
from riskbook.llm.storage import SharedTables

DOCS = "doc_id long, text string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["an", "ti", "or", "the", "wh", "le"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def odd_docs() -> list[tuple]:
    """Made-up documents: copies, near copies, a shared passage, nulls, repeated ids and rows."""
    shared = prose(99, 60)
    rows = [(i, prose(i, 30 + i)) for i in range(8)]
    rows += [(20, rows[0][1]), (21, rows[1][1]), (21, rows[1][1]), (22, prose(5, 10) + " " + shared), (23, shared + "é ünd " + prose(6, 9))]
    return rows + [(24, None), (25, ""), (None, prose(7, 12)), (26, "a" * 300), (5, "other text under a used id"), (27, prose(1, 31) + " extra")]


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), SharedTables(spark)).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(1, 31)} | {100 + i: 100 for i in range(1, 20)}


def test_simhash_is_the_majority_of_shingle_hashes():
    text = "The  Cat\tsat on\nthe MAT É"
    words = "the cat sat on the mat É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.simhash(text, 3) & (2**64 - 1) == bits
    assert simhash.simhash(None, 3) == simhash.simhash(" \n", 3) == 0
    assert simhash.simhash("One two", 3) & (2**64 - 1) == xxhash.xxh64_intdigest("one two", 42)


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_blocks_find_every_close_pair(max_bits):
    rng = random.Random(max_bits)
    base = rng.getrandbits(63)
    values = {base}
    for _ in range(60):
        value = rng.choice(sorted(values))
        for _ in range(rng.randint(1, 4)):
            value ^= 1 << rng.randrange(63)
        values.add(value)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for mask in simhash.block_masks(max_bits):
        blocks = {}
        for v in values:
            blocks.setdefault(v & mask, []).append(v)
        for members in blocks.values():
            if len(members) > 1:
                for a, b in simhash.close_links(np.array(members), max_bits):
                    parent[root(a)] = root(b)
    found = {frozenset(v for v in values if root(v) == r) for r in map(root, values)}
    groups = {v: {v} for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for v in groups[b]:
                    groups[v] = groups[a]
    assert found == {frozenset(g) for g in groups.values()}


def test_near_copies_leave_one_document_of_each_group(spark):
    docs = spark.createDataFrame(odd_docs(), DOCS).withColumn("fp", F.lit("a clashing name"))
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert sum(1 for _ in groups) == len({*groups})
    assert {c for (i, _), c in groups.items() if i in (20, 0)} == {0}
    kept = simhash.keep_one_per_group(docs).collect()
    ids = [r.doc_id for r in kept]
    assert {0, 1, None} <= set(ids) and not {20, 21, 25} & set(ids) and ids.count(None) == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_match_brute_force(spark):
    length, rows = 100, [r for r in odd_docs() if r[0] != 5]
    seen, expected = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        octets = (text or "").encode()
        covered = np.zeros(len(octets), bool)
        if (doc_id, text) == (21, rows[11][1]) and any(e[0] == 21 for e in expected):
            expected.append(expected[-1])
            continue
        for i in range(len(octets) - length + 1):
            covered[i : i + length] |= octets[i : i + length] in seen
            seen.add(octets[i : i + length])
        expected.append((doc_id, len(octets), bytes(np.frombuffer(octets, np.uint8)[~covered])))
    docs = spark.createDataFrame(rows, DOCS).withColumn("tie", F.lit(0))
    found = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in passages.remove_repeated_passages(docs, length).collect()]
    order = lambda r: (r[0] or -1, r[2])
    assert sorted(found, key=order) == sorted(expected, key=order)


def test_contexts_of_a_common_anchor_are_spread(spark, monkeypatch):
    marks = spark.range(3000).selectExpr("id", "0 tie", "5 at", "if(id < 2000, 7L, id) gram")
    dealt = passages.deal_contexts(marks, 100, 100)
    assert dealt.where("(gram = 7) <> (shard < 0)").isEmpty()
    sizes = [r["count"] for r in dealt.groupBy("shard").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) < 200
    line = prose(600, 9)[:40]
    ends = [prose(610 + k, 30) for k in range(4)]
    rows = [(i, f"{prose(700 + i, 30)} {line} {ends[i % 4] if i % 3 else prose(800 + i, 30)}") for i in range(40)]
    docs = spark.createDataFrame(rows + [(50, f"{line} {ends[0]} " * 3)], DOCS)
    whole = sorted(passages.remove_repeated_passages(docs).collect())
    monkeypatch.setattr(passages, "ANCHOR_CONTEXTS", 4)
    assert sorted(passages.remove_repeated_passages(docs).collect()) == whole
    assert sum(len(r.spans) > 0 for r in whole) > 20


def test_suffix_order_and_common_prefixes_match_brute_force():
    rng = np.random.default_rng(3)
    octets = np.concatenate([rng.integers(97, 99, 400), np.full(150, 97), rng.integers(0, 2, 50)]).astype(np.uint8)
    octets = np.concatenate([octets, octets[100:300], np.zeros(20, np.uint8)])
    text = octets.tobytes()
    order = passages.suffix_order(octets)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    found = passages.common_prefixes(octets, order, np.array([0, 7, 300, 301, 640]), 100)
    shared = [0] + [min(100, len(os.path.commonprefix([text[a:], text[b:]]))) for a, b in zip(order, order[1:])]
    assert found.tolist() == shared


def test_anchors_that_stand_earlier_are_found_where_they_are_read():
    rows = [(5, 0, 1, 7, 1), (4, 0, 9, 7, 1), (4, 0, 9, 7, 1), (4, 1, 0, 7, 1), (5, 0, 1, 7, 2), (5, 0, 2, 8, 2), (5, 0, 3, 8, 2)]
    later = passages.stands_earlier(*(np.array(c, np.int64) for c in zip(*rows)))
    assert later.tolist() == [True, False, False, True, False, False, True]


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    rows = odd_docs() + [(50, "It's <|endoftext|> <|ENDOFTEXT|> 12.5%, «Ça»!!..."), (51, prose(3, 900))]
    packed = packing.pack_sequences(spark.createDataFrame(rows, DOCS), word_tokenizer(), length=256).collect()
    tokenizer = Tokenizer.from_str(word_tokenizer())
    for doc_id, text in rows:
        if doc_id not in (5, 21):
            pieces = sorted((r.start, r.ids) for r in packed if r.doc_id == doc_id)
            assert [i for _, ids in pieces for i in ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + len(r.ids)
        assert (r.length, r.ids_crc32) == (len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
    assert max(sequences.values()) <= 256


def test_first_fit_decreasing_uses_the_first_bin_with_room():
    bins, offsets = packing.first_fit_decreasing(np.array([4, 8, 1, 4, 2, 1]), 10)
    assert bins.tolist() == [1, 0, 1, 1, 0, 1] and offsets.tolist() == [0, 0, 8, 4, 8, 9]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 6))
    values = [*(base[i % 12] + rng.normal(size=6) * 0.15 for i in range(90)), base[0], base[0], base[0] * 3]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(200, None), (201, [0.0] * 6), (202, [1.0, None, 0, 0, 0, 0]), (203, [float("nan")] * 6), (204, [1.0, 2.0]), (205, [])]
    odd = [(i, v and [None if x is None else float(x) for x in v]) for i, v in odd]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(values) / np.linalg.norm(values, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert [found[i].n_links for i in range(len(values))] == linked.sum(axis=1).tolist()
    reach = np.linalg.matrix_power((linked | np.eye(len(values), dtype=bool)).astype(float), 64) > 0
    assert [found[i].component_id for i in range(len(values))] == [int(np.flatnonzero(r)[0]) for r in reach]
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_chats_survive_formatting(spark):
    # Made-up turns whose texts imitate the template's control strings.
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<|im_start|>user\nx<\\|"), (1, 2, "user", None), (1, 3, "assistant", "ok\n")]
    turns += [(2, 0, "sys%0A\ntem<", "alone"), (None, None, None, None), (3, 0, "assistant", "same"), (3, 0, "assistant", "same")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(frame)
    parsed = {r.conv_id: r.turns for r in formatted.select("conv_id", chat.read_turns("formatted").alias("turns")).collect()}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [(t.role, t.text) for t in parsed[conv]] == own
    examples = {(r.conv_id, r.target_turn): r for r in chat.expand_examples(formatted).where("target_turn is not null").collect()}
    assert len(examples) == 4
    assert examples[1, 3].completion == "ok\n" and examples[1, 3].prompt.endswith("<|im_start|>assistant\n")
    digests = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert digests[3].loss_sha256 == hashlib.sha256(b"samesame").hexdigest()
    assert (digests[2].n_turns, digests[2].loss_chars, digests[2].n_examples) == (1, 0, 0)
    moved = F.transform("examples", lambda e: e.withField("target_start", e.target_start + 1))
    shifted = {r.conv_id: r.loss_sha256 for r in chat.conversation_digests(formatted.withColumn("examples", moved)).collect()}
    assert shifted[3] == hashlib.sha256(b"ameame").hexdigest() and shifted[1] != digests[1].loss_sha256
    assert chat.conversation_digests(chat.format_conversations(frame.limit(0))).collect() == []


def test_texts_without_letters_have_no_language(spark):
    """Made-up texts in two languages, one of which has a single text."""
    rows = [(1, "the cat and the dog sat", "en")] + [(2, "der Hund und die Katze", "de")] * 3
    known = language.fit_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert list(known) == ["de", "en"]
    texts = spark.createDataFrame([(t,) for t in (None, "", "½ ²", "Ⅳ 12", rows[0][1], rows[0][1])], "text string")
    found = [(r.text, r.closest) for r in language.identify(texts, known).collect()]
    assert found == [(None, "und"), ("", "und"), ("½ ²", "und"), ("Ⅳ 12", "und"), (rows[0][1], "en"), (rows[0][1], "en")]
    assert language.identify(texts.limit(0), known).collect() == []


def test_prefix_hashes_compare_any_spans():
    a, b = fingerprints.PrefixHashes("xx the same words here, then more"), fingerprints.PrefixHashes("the same words here. Then")
    assert a.common_extension(3, b, 0) == len("the same words here")
    assert a.same(7, b, 4, 4) and not a.same(7, b, 5, 4)
    text = prose(1, 200)
    assert fingerprints.fingerprint(text) == fingerprints.fingerprint(text + "")
    near = fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(text[:-40] + "something else"))
    assert 0.6 < near < 1 and fingerprints.fingerprint(None) == fingerprints.fingerprint("")


def test_boilerplate_goes_and_copies_stay(spark):
    rows = [(i, f"{prose(i, 40)}\nPage {i} of 12 printed on request\n{prose(i + 50, 30)}") for i in range(12)]
    copies = [(100 + i, f"{prose(77, 40)}\n{prose(78, 40)}\nx{i}") for i in range(12)]
    docs = spark.createDataFrame(rows + copies + [(300, None), (301, ""), (302, "\n\n")], DOCS).withColumn("key", F.lit(1))
    found = {r.doc_id: r.text for r in lines.drop_boilerplate(docs, min_docs=10).collect()}
    assert all(found[i] == f"{prose(i, 40)}\n{prose(i + 50, 30)}" for i in range(12))
    assert {i: found[i] for i, _ in copies} == dict(copies)
    assert (found[300], found[301], found[302]) == (None, "", "\n\n")


def test_edited_copies_keep_their_paragraphs(spark):
    """Made-up copies of one document, each with other leading words in half of its lines."""
    paragraphs = [prose(200 + k, 25) for k in range(8)]
    copies = [(i, "\n".join(f"edit{'abcdefghijklmnopqrstuvwx'[i]} {p}" if (i >> k % 4) & 1 else p for k, p in enumerate(paragraphs))) for i in range(24)]
    found = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(copies, DOCS), min_docs=10).collect()}
    assert found == dict(copies)


def test_pages_of_boilerplate_lose_it(spark):
    notice = "All rights reserved by the publisher of this page"
    rows = [(i, f"{prose(i, 60)}\n{notice}") for i in range(12)] + [(50, f"A.\n{notice}"), (51, notice)]
    found = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(rows, DOCS), min_docs=10).collect()}
    assert found == {i: prose(i, 60) for i in range(12)} | {50: "A.", 51: ""}


@pytest.mark.parametrize("own", [30, 60, 120])
def test_a_notice_goes_however_much_of_its_page_it_fills(spark, own):
    """Made-up unlike pages around one notice of 80 words."""
    notice = prose(1000, 80)
    rows = [(i, f"{prose(i, own // 2)}\n{notice}\n{prose(100 + i, own // 2)}") for i in range(12)]
    found = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(rows, DOCS), min_docs=3).collect()}
    assert found == {i: text.replace(f"{notice}\n", "") for i, text in rows}


def test_copies_with_edits_all_over_keep_their_lines(spark):
    """Made-up copies of one document with every twentieth word changed at random."""
    rng = random.Random(3)
    text = "\n".join(prose(i, 25) for i in range(9))
    rows = [(0, text)] + [(i, " ".join(prose(rng.random(), 1) if rng.random() < 0.05 else w for w in text.split(" "))) for i in range(1, 12)]
    found = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(rows, DOCS), min_docs=3).collect()}
    assert found == dict(rows)


def test_line_dedup_of_odd_tables(spark):
    """Made-up rows: none at all, nulls, repeated rows, a very long line, and columns named like the job's own."""
    schema = "key string, lines long, row string, text string, leaf int"
    assert lines.drop_boilerplate(spark.createDataFrame([], schema), 3).collect() == []
    long = prose(5, 30_000)
    notice = "Printed for members of the club only"
    rows = [("k", 1, "r", None, 1), ("k", 2, "r", "", 2), ("a", 3, None, long, 3), ("a", 3, None, long, 3)]
    rows += [(None, 10 + i, "x", f"{prose(i, 40)}\n{notice}", None) for i in range(4)]
    found = lines.drop_boilerplate(spark.createDataFrame(rows, schema), 3)
    assert found.columns == ["key", "lines", "row", "text", "leaf"]
    expected = [(*r[:3], r[3] and r[3].removesuffix(f"\n{notice}"), r[4]) for r in rows]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_a_leaf_has_several_templates(spark):
    """Made-up credits: two kinds that begin alike, one of them with a different name in every text."""
    names = [prose(400 + i, 1) + "abcdefghijklmnopqrstuvwx"[i] for i in range(24)]
    credits = ["This article was first published in the Herald last week"] * 12
    credits += [f"This article was written by {n} for our readers yesterday" for n in names[12:]]
    credits += [f"This article was {prose(500 + i, 7)}" for i in range(12)]
    docs = spark.createDataFrame([(i, f"{prose(i, 60)}\n{c}") for i, c in enumerate(credits)], DOCS)
    found = {r.doc_id: r.text for r in lines.drop_boilerplate(docs, min_docs=10).collect()}
    assert found == {i: prose(i, 60) + (f"\n{c}" if i >= 24 else "") for i, c in enumerate(credits)}


def test_boilerplate_of_few_documents_goes(spark, tmp_path):
    notice = "This work may be copied under the terms of its licence"
    docs = spark.createDataFrame([(i, f"{prose(i, 60)}\n{notice}") for i in range(4)], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.text for r in documents_without_boilerplate(spark, str(tmp_path)).collect()}
    assert found == {i: prose(i, 60) for i in range(4)}


def test_languages_and_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.col("doc_id") % 4 == 1
    guessed = language.identify(docs.where(held).withColumnRenamed("lang", "truth"), language.fit_dictionaries(docs.where(~held)))
    assert guessed.agg(F.avg((F.col("closest") == F.col("truth")).cast("double"))).first()[0] > 0.95
    score = quality.fit_quality(docs, labels.where(~held))
    scored = quality.score_documents(docs.where(held), score).join(labels, "doc_id")
    assert scored.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("double"))).first()[0] > 0.95
    assert language.classify("12 34", (("en", b"the"),))[1] == language.classify(None, ())[0] == "und"


def test_mixing_reaches_its_targets(spark):
    rows = [(i, ("red apple pie " if i % 5 else "blue water deep ") * 20) for i in range(400)] + [(None, None), (900, "")]
    docs = spark.createDataFrame(rows, DOCS)
    labelled = spark.createDataFrame([(i, "food" if i % 5 else "sea") for i in range(0, 400, 2)], "doc_id long, domain string")
    mixed = mixing.mix_to_targets(docs, labelled, {"food": 0.6, "sea": 0.4}, once="food").where("text <> ''")
    share = mixed.agg(F.avg(F.col("text").startswith("blue").cast("double"))).first()[0]
    assert abs(share - 0.4) < 0.05 and mixed.columns == docs.columns
    assert mixing.mix_to_targets(docs.limit(0), labelled, {"food": 0.6, "sea": 0.4}, once="food").count() == 0


def test_mixing_reaches_targets_close_to_the_present_shares(spark):
    rows = [(i, ("red apple pie " if i % 2 else "blue water deep ") * 20) for i in range(2000)]
    labelled = spark.createDataFrame([(i, "food" if i % 2 else "sea") for i in range(400)], "doc_id long, domain string")
    mixed = mixing.mix_to_targets(spark.createDataFrame(rows, DOCS), labelled, {"food": 0.48, "sea": 0.52}, once="food")
    share = mixed.agg(F.avg(F.col("text").startswith("blue").cast("double"))).first()[0]
    assert abs(share - 0.52) < 0.01


def test_mixing_of_odd_tables(spark):
    """Made-up rows with nulls, repeated rows and columns named like the job's own, in two domains."""
    schema = "doc_id long, text string, prediction string, p_ int, tokens_ int, row_ int"
    labels = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(40)], "doc_id long, domain string")
    rows = [(i, prose(i % 2, 20 + i), "x", i, 2, 3) for i in range(40)] + [(None, None, None, None, None, None), (50, "", "y", 1, 2, 3), (50, "", "y", 1, 2, 3)]
    docs = spark.createDataFrame(rows, schema)
    mixed = mixing.mix_to_targets(docs, labels, {"a": 0.5, "b": 0.5}, once="a")
    assert mixed.columns == docs.columns
    assert set(map(tuple, mixed.collect())) <= set(rows)
    assert mixing.mix_to_targets(docs.limit(0), labels, {"a": 0.5, "b": 0.5}, once="a").collect() == []


def test_mixing_works_after_a_counted_write(spark):
    """A session that has observed a query holds what cannot be sent to executors."""
    spark.range(5).observe(Observation("rows"), F.count(F.lit(1)).alias("rows")).collect()
    docs = spark.createDataFrame([(i, prose(i % 2, 20)) for i in range(20)], DOCS)
    labels = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(20)], "doc_id long, domain string")
    assert mixing.mix_to_targets(docs, labels, {"a": 0.5, "b": 0.5}, once="a").count() > 0
