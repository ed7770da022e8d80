"""The corpus operators against brute force, exact round trips and hand-written rows. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from slotpulse.llm import byte_bpe, chat, discriminant, licence_lookup, quality_rules, simhash, suffix_dedup, template_leaks, toxicity, web_archives
from slotpulse.llm.components import connected_components

DOCS = "doc_id long, text string, row string, fp long"  # with columns that clash with the operators' own names
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS).repartition(3)


def _long_enough(text: bytes, length: int) -> range:
    return range(len(text) - length + 1)


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(3)
    passages = [" ".join(rng.choice(["alpha", "be", "é", "zz "]) for _ in range(rng.randint(10, 60))) for _ in range(6)]
    rows = [(i, "".join(rng.choice(passages)[rng.randint(0, 30) :] + rng.choice("xy\n") for _ in range(rng.randint(0, 5)))) for i in range(120)]
    rows += [(500, None), (501, "a" * 2000), (502, "a" * 300), (503, "ab" * 200)]
    first: dict[bytes, int] = {}
    for i, text in rows:
        data = (text or "").encode()
        for s in _long_enough(data, 50):
            first[data[s : s + 50]] = min(first.get(data[s : s + 50], i), i)
    want = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = {p for s in _long_enough(data, 50) if first[data[s : s + 50]] < i for p in range(s, s + 50)}
        want[i] = (len(data), len(gone), sum(p - 1 not in gone for p in gone), bytes(b for p, b in enumerate(data) if p not in gone))
    found = suffix_dedup.remove_repeated_strings(_docs(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want


def test_suffixes_come_in_order():
    rng = random.Random(1)
    text = bytes(rng.choice(b"ab") for _ in range(300)) * 3 + bytes(60)
    starts = np.arange(900)
    order, heads = suffix_dedup.sort_suffixes(np.frombuffer(text, np.uint8), starts, 50)
    strings = [text[s : s + 50] for s in order.tolist()]
    assert strings == sorted(strings)
    assert heads.tolist() == [True, *(a != b for a, b in zip(strings, strings[1:]))]


def test_ledger_counts_and_ablation(spark):
    eight = "a b c d e f g h"
    rows = [(1, f"{eight}\n{eight}\nlast"), (2, None), (3, " ".join(f"word{i}" for i in range(30)) + " #|"), (4, "héé " * 3)]
    ledger = quality_rules.ledger(_docs(spark, rows))
    found = {r.doc_id: r for r in ledger.collect()}
    assert (found[1].n_words, found[1].n_dup_lines, found[1].n_repeat_words) == (17, 1, 16)
    assert (found[2].n_words, found[2].failed_rules & 1) == (0, 1)
    assert (found[3].n_symbols, found[3].failed_rules) == (2, 0)
    assert (found[4].word_chars, found[4].n_words) == (9, 3)
    report = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablation(ledger, "base-1").collect()}
    assert report == {"few_words": (3, 2), "repeated_windows": (1, 0)}


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    letters = "'strevmldSR  \n\t 　éß1२!?-’字😀a\0"
    rows = [(i, "".join(rng.choice(letters) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows += [(900, None), (901, "a" * 3000), (902, " " * 500 + "x"), (903, "<|endoftext|>")]
    # letters that few Unicode tables know yet, and a text of long unbroken strings
    rows += [(904, "a\u1c89b \u1c8a1 \U00010d4a\U00010d40x"), (905, " ".join("".join(rng.choice("abcé") for _ in range(4000)) for _ in range(50)))]
    encoded = byte_bpe.encode(_docs(spark, rows), ranks)
    tokens = {r.doc_id: (r.ids, r.offsets) for r in encoded.collect()}
    decoded = {r.doc_id: bytes(r.text_bytes) for r in byte_bpe.decode(encoded, ranks).collect()}
    names = {n: t for t, n in ranks.items()}
    for i, text in rows:
        ids, offsets = tokens[i]
        assert ids == library.encode_ordinary(text or "")
        assert decoded[i] == (text or "").encode()
        assert offsets == np.cumsum([0, *(len(names[n]) for n in ids)])[:-1].tolist()
    in_one_pass = {r.doc_id: r for r in byte_bpe.encode_and_decode(_docs(spark, rows), ranks).collect()}
    for i, text in rows:
        row = in_one_pass[i]
        assert (row.n_tokens, bytes(row.packed_ids)) == (len(tokens[i][0]), np.array(tokens[i][0], "<u4").tobytes())
        assert bytes(row.text_bytes) == (text or "").encode()


def test_code_points_have_the_classes_of_the_library():
    every = "".join(chr(n) for n in range(0x110000) if not 0xD800 <= n < 0xE000)
    ranks = {bytes([n]): n for n in range(256)}
    for kind, pattern in ((byte_bpe.LETTER, r"\p{L}+"), (byte_bpe.NUMBER, r"\p{N}+"), (byte_bpe.RUN, r"\s+")):
        library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        assert np.flatnonzero(byte_bpe._classes() == kind).tolist() == sorted(map(ord, library.decode(library.encode_ordinary(every))))


def test_leaks_with_other_numbers_and_names(spark):
    item = "When the farmer sold 12 apples to Maria for cash the farmer then gave 12 more apples to Maria for nothing at all"
    other = item.replace("12", "7").replace("Maria", "Tomas")
    rows = [(1, f"Some words before. {item} And after."), (2, other), (3, other.replace("gave 7", "gave 9").replace("more apples to Tomas", "more apples to Karl")), (4, "quite another text about trains and the weather of today"), (5, None), (None, item)]
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in template_leaks.find_leaks(_docs(spark, rows), benchmark).orderBy("doc_id").collect()] == [(1, 1), (2, 1)]


def test_leaks_with_other_names_that_start_sentences(spark):
    item = "Tom has 5 apples. Tom gives 2 apples to Anna. How many apples does Tom have?"
    other = item.replace("Tom", "Lena").replace("Anna", "Karl").replace("5", "9")
    rows = [(1, other), (2, f"Some words before {other}"), (3, other.replace("Lena gives", "Paul gives")), (4, "How many people live in Rome? Nobody knows.")]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = template_leaks.find_leaks(_docs(spark, rows), benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.matched_windows, r.item_windows) for r in found] == [(1, 12, 12), (2, 12, 12)]


def test_leaks_with_a_word_more_between_repeated_values(spark):
    item = "the baker puts 5 kg of flour into the large bowl and later on adds another 5 kg of sugar before the dough rests for one whole night in the cold"
    rows = [(1, item.replace("and later", "and then later")), (2, item.replace("another 5", "another 6"))]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in template_leaks.find_leaks(_docs(spark, rows), benchmark).collect()] == [1]


def test_verbatim_leaks_of_short_items(spark):
    benchmark = spark.createDataFrame([(1, "Solve 3x + 5 = 20"), (2, "Who wrote Faust?"), (3, "?"), (4, None)], "item_id long, text string")
    rows = [(1, "Now solve 3x+5 = 20."), (2, "Solve 3x - 5 = 20, or 3x + 5 = 20"), (3, "They asked: who wrote\nFaust? Who wrote Faust?"), (4, "Faust"), (5, None), (6, "")]
    found = template_leaks.find_leaks(_docs(spark, rows), benchmark).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 1, 1), (3, 2, 1, 1)]


def test_fingerprint_and_classes(spark):
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("the cat sat", "cat sat down")]
    assert simhash.fingerprint(b"The  CAT sat\ndown") == hashes[0] & hashes[1]
    assert spark.range(1).select(F.xxhash64(F.lit("the cat sat"))).first()[0] % 2**64 == hashes[0]
    rng = random.Random(2)
    words = [f"w{rng.randint(0, 999)}" for _ in range(400)]
    rows = [(9, " ".join(words)), (4, " ".join([*words[:-1], "changed"])), (5, None), (6, "  "), (7, "one"), (None, "one"), (7, "one")]
    found = simhash.near_duplicates(_docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id) == [(4, 4), (5, 5), (6, 5), (7, 7), (7, 7), (9, 4)]
    assert [r.component_id for r in found if r.doc_id is None] == [None]


@pytest.mark.parametrize("join", [simhash._compare, simhash._bridge])
def test_links_under_one_key_join_what_is_near(join):
    rng = random.Random(4)
    fps = sorted({sum(1 << 5 * b for b in rng.sample(range(8), rng.randint(0, 5))) | rng.choice([0, 0xFFF << 45]) for _ in range(60)})
    fps = np.array(fps, np.uint64)

    def classes(links):
        label = list(range(len(fps)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, y in enumerate(label) if y == x) for x in label}

    near = simhash._near if join is simhash._compare else lambda d, n: np.bitwise_count(d) <= n
    assert classes(join(fps, 3)) == classes([(i, j) for i in range(len(fps)) for j in range(i) if near(fps[i : i + 1] ^ fps[j], 3)[0]])


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200), (200, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 200: 100}


def test_snapshots_collapse_into_the_longest(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes <|im_end|>"), (3, 0, "user", "hi"), (3, 1, "assistant", "no"), (4, 0, "user", "hi"), (4, 1, "assistant", "no"), (4, 1, "assistant", "no"), (5, None, None, None), (None, 0, "user", "x")]
    found = chat.render(chat.maximal_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    assert {r.conv_id: r.n_turns for r in found} == {2: 2, 3: 2, 5: 1}
    assert next(r.chat for r in found if r.conv_id == 2) == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes < |im_end|><|im_end|>\n"


def test_archive_records_survive_conversion(spark, workdir):
    def record(url, key, body, more=""):
        block = f"HTTP/1.0 200 OK\r\nX-Key: {key}\r\n\r\n".encode() + body
        return f"{url} 192.0.2.1 2026 text/html {more}{len(block)}\n".encode() + block + b"\n"

    def archive(version, records, more=""):
        block = f"{version} 0 made-up\nfields\n".encode()
        return f"filedesc://a.arc 0.0.0.0 2026 text/plain {more}{len(block)}\n".encode() + block + b"\n" + b"".join(records)

    more = "200 - - 0 a.arc "
    one = archive(1, [record("http://a/b c", 1, b"same\r\n\r\nWARC/1.1"), record("http://a/", 2, b"")])
    two = archive(2, [record("http://b/", 3, b"same\r\n\r\nWARC/1.1", more), record("http://b/", 4, "é".encode(), more)], more)
    files = spark.createDataFrame([(one,), (two,), (None,), (b"",)], "content binary")
    found = {r.key: r for r in web_archives.payload_records(files, f"{workdir}/warc", "X-Key").collect()}
    assert {k: (r.payload_bytes, r.record_type, r.refers_to) for k, r in found.items()} == {1: (16, "revisit", 3), 2: (0, "response", None), 3: (16, "response", None), 4: (2, "response", None)}
    assert found[2].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_quality_and_toxicity_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = docs.join(labels, "doc_id").withColumn("held_out", F.col("doc_id") % 4 == 0)
    measured = discriminant.statistics(rows).select("row.quality", "row.held_out", *discriminant.STATISTICS)
    score = discriminant.score(discriminant.fit(measured.where("NOT held_out"), "quality"))
    right = measured.where("held_out").select(F.avg(((score >= 0.7).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95

    chain = toxicity.train(rows.where("NOT held_out").withColumn("first", F.col("toxic")), ["first", "toxic"])
    found = toxicity.predict(rows.where("held_out"), chain, ["first", "score"]).join(labels, "doc_id")
    assert found.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0] > 0.93


def test_licences_by_canonical_text(spark):
    known = licence_lookup.known_licences(spark)
    text = next(t for t in os.listdir(os.path.join(os.path.dirname(licence_lookup.__file__), "licences")) if t == "MIT.txt")
    with open(os.path.join(os.path.dirname(licence_lookup.__file__), "licences", text), encoding="utf-8") as file:
        mit = file.read()
    rows = [(1, mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2026 Somebody").replace("SUBLICENSE", "sublicence")), (2, "Words.\nreleased under the MIT licence\nmore"), (3, None), (4, mit + "\nmore")]
    found = {r.doc_id: (r.licence, r.notices) for r in licence_lookup.scan(_docs(spark, rows), known).collect()}
    assert found[1][0] == "MIT"
    assert found[2] == (None, ["MIT"])
    assert found[3] == (None, []) and found[4][0] is None


def test_licences_in_usual_variants(spark):
    folder = os.path.join(os.path.dirname(licence_lookup.__file__), "licences")
    texts = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            texts[name.removesuffix(".txt")] = file.read()
    bsd = texts["BSD-3-Clause"].replace("the University nor", "Some Company Inc. nor").replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND").replace("THE REGENTS\nOR", "THE COPYRIGHT OWNER OR").replace("SHALL THE REGENTS", "SHALL THE COPYRIGHT OWNER")
    assert "REGENTS" not in bsd
    whole = {
        "MIT": "MIT License\n\n" + texts["MIT"],
        "BSD-3-Clause": "BSD 3-Clause License\n\n" + bsd,
        "BSD-2-Clause": texts["BSD-2-Clause"],
        "Apache-2.0": texts["Apache-2.0"].split("   APPENDIX:")[0],
        "GPL-2.0": texts["GPL-2.0"],
        "LGPL-3.0": texts["LGPL-3.0"],
    }
    lines = {"// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL-3.0", "This software is distributed under the terms of the GNU General Public License v3.0.": "GPL-3.0"}
    rows = [*enumerate(whole.values()), *enumerate((f"words\n{x}\nmore" for x in lines), 100)]
    found = {r.doc_id: r for r in licence_lookup.scan(_docs(spark, rows), licence_lookup.known_licences(spark)).collect()}
    assert [found[i].licence for i in range(len(whole))] == list(whole)
    assert [found[100 + i].notices for i in range(len(lines))] == [[x] for x in lines.values()]


def test_licences_with_unusual_holders(spark):
    folder = os.path.join(os.path.dirname(licence_lookup.__file__), "licences")
    texts = {}
    for name in ("MIT", "BSD-3-Clause"):
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as file:
            texts[name] = file.read()
    mit = texts["MIT"].replace("Copyright (c) <year> <copyright holders>", "Copyright Foo Authors")
    assert "Foo" in mit
    bsd = texts["BSD-3-Clause"].replace("the University nor", f"{'Some Long Company Name and ' * 20}Sons nor")
    found = licence_lookup.scan(_docs(spark, [(1, mit), (2, bsd)]), licence_lookup.known_licences(spark))
    assert {r.doc_id: r.licence for r in found.collect()} == {1: "MIT", 2: "BSD-3-Clause"}


def test_archives_with_repeated_records(spark, workdir):
    def record(key):
        block = f"HTTP/1.0 200 OK\r\nX-Key: {key}\r\n\r\nsame".encode()
        return f"http://a/{key} 192.0.2.1 2026 text/html {len(block)}\n".encode() + block + b"\n"

    block = b"1 0 made-up\nfields\n"
    archive = f"filedesc://a.arc 0.0.0.0 2026 text/plain {len(block)}\n".encode() + block + b"\n" + record(1) + record(2) + record(2)
    files = spark.createDataFrame([(archive,)], "content binary")
    found = web_archives.payload_records(files, f"{workdir}/warc", "X-Key").collect()
    assert sorted((r.key, r.refers_to or 0) for r in found)[0] == (1, 2)
    assert sorted(r.key for r in found) == [1, 2, 2]


def test_scores_without_labels(spark):
    docs = _docs(spark, [(1, "some words"), (2, None)])
    unlabelled = docs.withColumn("label", F.lit(None).cast("int"))
    measured = discriminant.statistics(unlabelled).select("row.label", *discriminant.STATISTICS)
    assert [r[0] for r in measured.select(discriminant.score(discriminant.fit(measured, "label"))).collect()] == [0.5, 0.5]
    found = toxicity.predict(docs, toxicity.train(unlabelled, ["label"]), ["score"]).collect()
    assert {r.doc_id: r.score for r in found} == {1: 0.5, 2: 0.5}


def test_operators_take_an_empty_table(spark):
    empty = _docs(spark, [(1, "x")]).where("false")
    ranks = {bytes([n]): n for n in range(256)}
    for result in (
        suffix_dedup.remove_repeated_strings(empty),
        quality_rules.ledger(empty),
        byte_bpe.decode(byte_bpe.encode(empty, ranks), ranks),
        byte_bpe.encode_and_decode(empty, ranks),
        simhash.near_duplicates(empty),
        template_leaks.find_leaks(empty, empty.withColumnRenamed("doc_id", "item_id")),
        licence_lookup.scan(empty, licence_lookup.known_licences(spark)),
    ):
        assert result.count() == 0
