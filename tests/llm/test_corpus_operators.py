"""Corpus operators against brute force, exact round trips and held-out labels, on rows made up here."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import (
    chat_format,
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    language_id,
    licenses,
    packing,
    personal_data,
    pieces,
    tokens,
)
from tests.compare import assert_same_rows
from tests.conftest import ODD, SF, SMALL, duck_for

DRAW = random.Random(5)
SCHEMA = "doc_id long, text string, lang string, keep_id string, _row int"


def words(n):
    return [f"w{DRAW.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = words(60)
    near = [base[:k] + ["changed"] + base[k + 1 :] for k in (0, 1, 30)]
    lists = [base, base, *near, words(40), ["one"], ["A", "b"], words(9000), ["x" * 5000]]
    rows = [" ".join(x) for x in lists] + ["", None, " \t\n", "a  b", "..."]
    return [*enumerate(rows), (3, rows[3]), (None, rows[0])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def roots(n, links):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return [root(k) for k in range(n)]


def test_shingle_components_equal_brute_force(docs, texts, empty):
    sets = []
    for _, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[k : k + 3]) for k in range(len(found) - 2)} or ({tuple(found)} if found else set()))
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    ]
    group = roots(len(sets), links)
    ids = [i for i, _ in texts]
    least = {g: min(i for i, h in zip(ids, group) if h == g and i is not None) for g in group}
    want = sorted((i is None, i or 0, len(s), least[g]) for i, s, g in zip(ids, sets, group))
    got = jaccard_join.shingle_components(docs, 3, 90).collect()
    assert sorted((r[0] is None, r[0] or 0, r[1], r[2]) for r in got) == want
    assert jaccard_join.shingle_components(empty).count() == 0


def test_exact_copies(spark, docs, empty):
    sql = duck_for(ODD)
    sql.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{ODD}/documents.parquet')")
    assert_same_rows(exact_dedup.exact_copies(spark, ODD), sql, exact_dedup.EXACT_COPIES_SQL)
    tiny = exact_dedup.mark_copies(exact_dedup.with_fingerprint(docs), bits=8).collect()
    full = exact_dedup.mark_copies(exact_dedup.with_fingerprint(docs)).collect()
    assert sorted(map(str, tiny)) == sorted(map(str, full)) and {r["_row"] for r in full} == {1}
    assert exact_dedup.mark_copies(exact_dedup.with_fingerprint(empty)).count() == 0


def test_few_unique_rows_pass_the_filter(spark):
    ids = spark.range(300_000).selectExpr("xxhash64(if(id < 40000, id div 2, id)) _hash", "id < 40000 again")
    got = exact_dedup.with_filter_hits(ids).groupBy("again").agg(F.count_if("_hit"), F.count("*")).collect()
    hits = {r[0]: r[1:] for r in got}
    assert hits[True] == (40_000, 40_000) and hits[False][0] < 0.01 * hits[False][1]


def test_names_with_dots(spark):
    rows = spark.createDataFrame([(1, "a b", 2), (3, "a  b", 4)], "doc_id long, text string, `x.y` int")
    marked = exact_dedup.mark_copies(exact_dedup.with_fingerprint(rows)).collect()
    assert sorted((r["doc_id"], r["x.y"], r["kept"]) for r in marked) == [(1, 2, True), (3, 4, False)]
    assert sorted(r["x.y"] for r in personal_data.pseudonymise(rows, "k").collect()) == [2, 4]
    found = language_id.identify(rows, [], np.zeros((1, language_id.GRAMS), np.float32)).collect()
    assert sorted(r["x.y"] for r in found) == [2, 4]


def test_pseudonyms(spark, docs, empty):
    # Invented personal data.
    found = ["+1 (743) 555-3824", "ab.c19@mail5.example.com", "4845168114407329", "10.2.3.255", "2024-02-29"]
    kept = ["9807915762804490", "300.1.1.1", "version 3.", "2024-13-01"]
    rows = [(k, f"see {x}, then") for k, x in enumerate(found + kept + found)]
    new = {r["doc_id"]: r for r in personal_data.pseudonymise(spark.createDataFrame(rows, "doc_id int, text string"), "k").collect()}
    for k, x in enumerate(found):
        text = new[k]["text"]
        assert x not in text and new[k]["n_replaced"] == 1 and text == new[k + len(found + kept)]["text"]
    assert [new[k]["text"] for k in range(5, 9)] == [rows[k][1] for k in range(5, 9)]
    card = re.search(r"\d{16}", new[2]["text"])[0]
    digits = [int(c) for c in reversed(card)]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    pairs = spark.range(100).select(F.array(F.floor(F.col("id") / 10), F.col("id") % 10).alias("v"))
    ten = F.array(F.lit(10).cast("long"), F.lit(10).cast("long"))
    assert pairs.select(personal_data.permute(F.col("v"), ten, "k")).distinct().count() == 100
    assert personal_data.pseudonymise(docs, "k").count() == docs.count()
    assert personal_data.pseudonymise(empty, "k").count() == 0


def test_secrets_after_key_words_in_any_case(spark):
    # Invented secrets.
    rows = [(k, f'{word}"QWERTYUIOPASDFGHJKL"') for k, word in enumerate(["TOKEN = ", "API_KEY=", "Password: ", "Secret=", "token="])]
    got = personal_data.pseudonymise(spark.createDataFrame(rows, "doc_id int, text string"), "k").collect()
    assert all(r["n_replaced"] == 1 and "QWERTY" not in r["text"] for r in got)


def test_cards_beside_other_numbers(spark):
    # Well-known test card numbers and invented values around them.
    card, amex = "4111 1111 1111 1111", "3782 822463 10005"
    cases = [
        (f"{card} 123", 1, " 123"), (f"{card} 12/27", 1, " 12/27"), (f"77 {card}", 1, "77 "), (f"1235 {card} 9", 1, "1235 "),
        (f"{amex} 1234", 1, " 1234"), ("4111111111111111 123", 1, " 123"), (f"{card} {amex}", 2, " "), (f"{card} 2024-02-28", 2, " "),
        (f"{card} 10.2.3.255", 2, " "), (f"{card} 555-123-4567", 2, " "), (f"{card} 12ab@example.com", 2, ".com"), ("12 15 18 22 31 44 58 61", 0, "12 15 18 22 31 44 58 61"),
    ]
    docs = spark.createDataFrame([(k, f"pay {c[0]}, then") for k, c in enumerate(cases)] + [(99, f"pay {card}, then")], "doc_id int, text string")
    got = {r["doc_id"]: r for r in personal_data.pseudonymise(docs, "k").collect()}
    alone = got[99]["text"][4:-6]
    for k, (text, n, kept) in enumerate(cases):
        new = got[k]["text"]
        assert got[k]["n_replaced"] == n and kept in new, (text, new)
        assert card not in new and amex not in new and "4111111111111111" not in new
        assert card not in text or alone in new


def test_longest_conversations(spark):
    # Invented chat turns: 1 begins 2, 3 equals 2, 4 differs in its last turn.
    talk = ["hi", "hello", "how?", "so."]
    rows = [(c, k, "user", t) for c, n in ((1, 2), (2, 4), (3, 4)) for k, t in enumerate(talk[:n])]
    rows += [(4, 0, "user", "hi"), (4, 1, "user", None), (4, 1, "user", None), (None, 0, "user", "hi"), (5, None, None, "<|im_end|>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.render(chat_format.longest_conversations(turns)).collect()}
    assert set(got) == {2, 4, 5} and got[2]["n_turns"] == 4 and got[4]["n_turns"] == 2
    assert got[5]["text"] == "<|im_start|>user\n<| im_end|><|im_end|>\n"
    assert chat_format.longest_conversations(turns.limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 7)  # so that buckets span several blocks
    draw = np.random.default_rng(1)
    centre = draw.standard_normal((3, 16))
    rows = [(k, (centre[k % 3] + draw.standard_normal(16) * 0.14).tolist(), k % 2) for k in range(90)]
    rows += [(90 + k, rows[k][1], rows[k][2]) for k in range(5)]
    odd = [(95, None, 1), (96, [0.0] * 16, 1), (97, [float("nan")] * 16, 1), (98, rows[0][1], None), (99, [], 0), (100, [None] * 16, 0)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    group = roots(len(rows), zip(*np.nonzero(near)))
    want = [(k, int(near[k].sum()), g, k == g) for k, g in enumerate(group)] + [(r[0], 0, r[0], True) for r in odd]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    assert near.any() and sorted(map(tuple, embedding_dedup.near_vectors(table).collect())) == want
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


def test_pieces_equal_the_library(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coder = pieces.PieceEncoder(path)
    more = ["Hello world, it's   fine\n\n x", "日本語 ü 🎉 <s> <0x0A> ▁a ▁▁b", "\t\x00a", "a" * 50, "", " ", "é,\n 12.5"]
    ids, bounds = coder.encode(pa.array(more))
    assert coder.decode(ids, bounds).to_pylist() == [coder.model.decode(coder.model.encode(t)) for t in more]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [coder.model.encode(t) for t in more]
    encoded = pieces.encode_pieces(docs, path)
    assert sorted(map(str, (r["ids"] for r in encoded.collect()))) == sorted(str(coder.model.encode(t or "")) for _, t in texts)
    back = pieces.decode_pieces(encoded, path).collect()
    assert sorted(r["text"] for r in back) == sorted(coder.model.decode(coder.model.encode(t or "")) for _, t in texts)
    assert pieces.encode_pieces(empty, path).count() == 0


def test_decoding_any_ids_equals_the_library():
    coder = pieces.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    lists = [[0, 1, 2, 5, 300], [], [0], [29871, 263], [263, 263], [200, 230, 263], [1, 263], [13, 263]]
    bounds = np.cumsum([0, *map(len, lists)])
    ids = np.array([i for own in lists for i in own])
    assert coder.decode(ids, bounds).to_pylist() == [coder.model.decode(own) for own in lists]


def test_document_pieces_hold_ids_and_decoded_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = pieces.PieceEncoder(path).model
    source = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(SMALL, "documents.parquet")).collect()}
    got = pieces.document_pieces(spark, SMALL).collect()
    assert len(got) == len(source)
    for r in got:
        assert r["ids"] == model.encode(source[r["doc_id"]] or "") and r["text"] == model.decode(r["ids"])


def test_license_notices(spark, docs, empty):
    rows = [(k, " ".join(words(30)) + f" {n.upper()}!! " + " ".join(words(7 * k))) for k, n in enumerate(licenses.NOTICES.values())]
    rows.append((99, "a license to print money, licensed by nobody"))
    got = licenses.find_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == list(enumerate(licenses.NOTICES))
    assert licenses.find_notices(docs).count() == 0 and licenses.find_notices(empty).count() == 0


def test_license_texts_and_headers(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution. "
    )
    name = (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission. "
    )
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'
    gnu = (
        "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
        "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction'
    )
    either = "BSD-2-Clause OR BSD-3-Clause"
    cases = [
        (bsd + end, {either, "BSD-2-Clause"}), (bsd + name + end, {either, "BSD-3-Clause"}), (mit, {"MIT"}),
        (gnu.format("program", "", "3"), {"GPL-3.0"}), (gnu.format("program", "", "2"), {"GPL-2.0"}),
        (gnu.format("library", "Lesser ", "2.1"), {"LGPL-2.1"}), (gnu.format("library", "Lesser ", "3"), {"LGPL-3.0"}),
        (gnu.format("program", "Affero ", "3"), {"AGPL-3.0"}),
        (isc + ", provided that the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
        (isc + '. THE SOFTWARE IS PROVIDED "AS IS"', {"0BSD"}),
        ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
    ]
    rows = [(k, " ".join(words(20 + k)) + f" {text} " + " ".join(words(20))) for k, (text, _) in enumerate(cases)]
    rows += [(100 + k, text) for k, (_, text) in enumerate(licenses.PASSAGES)]
    found = {}
    for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect():
        found.setdefault(r["doc_id"], set()).add(r["license"])
    assert {k: found.get(k) for k in range(len(cases))} == {k: want for k, (_, want) in enumerate(cases)}
    assert [found.get(100 + k) for k in range(len(licenses.PASSAGES))] == [{name} for name, _ in licenses.PASSAGES]


def test_special_marks_in_texts_get_their_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a <|endoftext|> B", None, "c <|ENDOFTEXT|>", "<|startoftext|>", "plain, text", ""]
    ids, bounds = tokens.WordEncoder(path).encode(pa.array(texts))
    want = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want and 49407 in want[0]
    with pytest.raises(ValueError):
        tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_memory_of_runs_stays_small(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = tokens.WordEncoder(path)
    held = [" ".join([*words(20000), "a~b", "~"]) for _ in range(2)]
    calls, whole = [], Tokenizer.from_file(path)

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts[0].split(f" {tokens.MARK} ")))
            return whole.encode_batch_fast(texts, **options)

    monkeypatch.setattr(coder, "tokenizer", Counted())
    ids, bounds = coder.encode(pa.array(held))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [whole.encode(x, add_special_tokens=False).ids for x in held]
    assert max(calls) <= 10_000 and sum(x.nbytes for x in (coder.known, coder.begin, coder.count)) < 40e6


def test_packing_keeps_every_id_once(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    whole = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t in texts)
    rows = packing.pack_documents(docs, path, with_ids=True).collect()
    assert sum(r["length"] for r in rows) == sum(map(len, whole))
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and len(r["ids"]) == r["length"]
    single = {i: t for i, t in texts if i not in (3, None)}
    for i, text in single.items():
        ids = [x for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]) for x in r["ids"]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_languages_of_held_out_texts(spark, docs, empty):
    found = language_id.document_languages(spark, SF)
    labelled = spark.read.parquet(os.path.join(SF, "documents.parquet")).select("doc_id", "lang")
    right = found.where("held_out").join(labelled, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97
    model = language_id.learn(spark.read.parquet(os.path.join(SF, "documents.parquet")))
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, *model).collect()}
    assert len(odd) and all(odd[k] == "und" for k in (10, 11, 12, 14))
    assert language_id.identify(empty, *model).count() == 0
    assert {r["lang_pred"] for r in language_id.identify(docs, *language_id.learn(empty)).collect()} == {"und"}


def test_languages_do_not_depend_on_the_texts_beside():
    # Made-up languages: three with 40 trigrams each, and one that has all of these and more, so it beats any two of the three.
    draw = np.random.default_rng(3)
    chance = np.full((4, language_id.GRAMS), 1e-7)
    for k in range(3):
        chance[k, 40 * k : 40 * k + 40] = 1 / 40
    chance[3, :240] = 1 / 240
    model = np.log(chance).astype(np.float32)
    three, two = draw.integers(0, 120, 900), draw.integers(0, 80, 900)
    alone = language_id.mixtures(three, np.zeros(900, int), 1, model)[0]
    beside = language_id.mixtures(np.concatenate([three, two]), np.repeat([0, 1], 900), 2, model)
    assert np.allclose(alone, beside[0], atol=1e-5)
    assert (alone > 0).tolist() == [True, True, True, False] and (beside[1] > 0).tolist() == [True, True, False, False]


def test_pipeline_runs_through(spark, docs):
    import corpus_pipeline

    shape = "doc_id long, text string, lang string, source string, n_chars long"
    small = spark.read.parquet(os.path.join(ODD, "documents.parquet")).select("doc_id", "text", "lang", "source", "n_chars")
    sizes = [small.count()]
    for name, stage in corpus_pipeline.STAGES:
        columns = small.columns
        small = corpus_pipeline.saved(stage(spark, small, ODD), name.replace(" ", "_"))
        sizes.append(small.count())
        assert small.columns == columns or name == "packing"
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] <= sizes[5]
    assert corpus_pipeline.drop_near_copies(spark, spark.createDataFrame([], shape), ODD).count() == 0


def test_large_family_of_similar_texts_equals_brute_force(spark):
    # Variants of one text: most pairs are just too different to link, some are linked.
    base, rows = words(60), []
    for _ in range(700):
        text = list(base)
        for k in DRAW.sample(range(60), DRAW.choice([1, 2, 2, 3])):
            text[k] = f"v{DRAW.randrange(10**6)}"
        rows.append(" ".join(text))
    sets = [{tuple(t[k : k + 3]) for k in range(58)} for t in map(str.split, rows)]
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = jaccard_join.shingle_components(docs, 3, 90).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == roots(len(rows), links)
    assert len(set(roots(len(rows), links))) > 10
