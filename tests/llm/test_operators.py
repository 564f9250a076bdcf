"""The text operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests; some hold invented personal data,
credentials or insults.
"""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from permway.llm import bpe, fingerprint, language_model, licenses, packing, pii, quality, secrets, similarity, toxicity

ODD = [None, "", " \n\t ", "a", "ü é 世界", "x " * 3000, "<|endoftext|> a  b\n\nc", "it's 'sand ''s", "a" * 5000]
COLUMNS = "doc_id long, text string, source string, score double, key long, n long"


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, texts, sources=None):
    """Documents with columns whose names operators use themselves, a null id and a repeated row."""
    rows = [(k, t, sources[k] if sources else "s", 0.5, 1, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def odd_table(spark):
    return table(spark, ODD).union(spark.createDataFrame([(None, "no id", None, None, None, None), (3, "a", "s", 0.5, 1, None)], COLUMNS))


@pytest.fixture(scope="module")
def vocabulary_words():
    return [f"w{k}" for k in range(300)]


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_file(vocabulary()), bpe.transducer(vocabulary())
    rng = random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(rng.choice(" aeth'sn\n.1é世") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    for text in texts:
        ids = np.frombuffer(own.encode(text), np.uint32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert own.decode(own.encode(text)) == text
    rows = bpe.encode_documents(odd_table(spark), vocabulary()).collect()
    assert len(rows) == len(ODD) + 2 and rows[0].ids == b"" and rows[0].decoded == ""


def test_packing_holds_every_token_once_without_padding(spark):
    docs = odd_table(spark)
    rows = packing.pack_documents(docs, vocabulary(), capacity=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(int)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id] += r.length
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    own = bpe.transducer(vocabulary())
    assert pieces[7] == len(own.encode(ODD[7])) // 4 + 1 and pieces[0] == 1 and pieces[3] == 4
    assert zlib.crc32(np.array([1], np.uint32).tobytes()) in {r.ids_crc32 for r in rows if r.doc_id == 0}


def test_packing_encodes_like_the_library_and_remembers_no_words():
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_file(vocabulary()), packing._encoder(vocabulary())
    rng = random.Random(3)
    special = list(own.special)
    parts = [*" aeth'sn\n\t.1é世\u00a0\u0085\x1c", *special, "  ", " the"]
    for text in ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(500)]:
        assert np.frombuffer(own.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
    tracemalloc.start()
    for k in range(200):
        own.encode(" ".join(f"w{k}x{i}" for i in range(200)))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 200_000


def test_repeated_words_equal_a_count_of_all_windows():
    rng = random.Random(2)
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 40))]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        assert quality.repeated_words(words) == len(covered)


def test_quality_keeps_prose_and_drops_menus(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["lo", "mi", "ra", "ne"]) for _ in range(rng.randint(1, 4)))
    prose = [". ".join(" ".join(word() for _ in range(12)) for _ in range(4)) + "." for _ in range(80)]
    menus = ["\n".join(" | ".join(word().upper() for _ in range(2)) for _ in range(20)) for _ in range(80)]
    docs = table(spark, prose + menus)
    labels = spark.createDataFrame([(k, int(k < 80)) for k in range(160) if k % 2], "doc_id long, quality int")
    field = quality.train_line_field(docs, labels)
    kept = {r.doc_id for r in quality.score_quality(docs, field).where("kept").collect()}
    assert kept == set(range(80))
    assert quality.keep_good_documents(docs, field).columns == docs.columns
    untrained = quality.train_line_field(docs.limit(0), labels)
    assert [r.kept for r in quality.score_quality(odd_table(spark), untrained).where("doc_id = 0").collect()] == [False]
    assert quality.score_quality(docs.limit(0), untrained).count() == 0


def _components(texts, width, part, whole):
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        k = min(width, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    least = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and whole * common >= part * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((least[a], least[b]))
                least = [low if x == high else x for x in least]
    return {k: (len(s), least[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "part", "whole"), [(3, 90, 100), (5, 8, 10)])
def test_similar_documents_equal_a_comparison_of_all_pairs(spark, vocabulary_words, width, part, whole, monkeypatch):
    rng, texts = random.Random(5), [None, "", "a b"]
    while len(texts) < 400:
        words = rng.choice(texts[3:] or [""]).split() if rng.random() < 0.7 else []
        words = words or [rng.choice(vocabulary_words) for _ in range(rng.choice([1, 3, 12, 40, 120, 300]))]
        for _ in range(rng.randint(0, 1 + len(words) // 25)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary_words)
        texts.append(" ".join(words))
    monkeypatch.setattr(similarity, "CHUNK", 2000)  # so that large blocks are dealt out in several chunks
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(table(spark, texts), width, (part, whole)).collect()}
    assert got == _components(texts, width, part, whole)


def test_one_of_each_group_stays(spark):
    kept = similarity.keep_one_of_each(odd_table(spark).union(table(spark, ["x"]).selectExpr("doc_id + 50", "'ü é 世界'", "source", "score", "key", "n")))
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, k) for k in range(9)] + [(True, 0)]


def test_language_model_beats_word_counts_and_counts_exactly(spark):
    rng = random.Random(6)
    tongues = [["ba" * k + end for k in range(1, 15)] for end in ("xo", "yi", "zu")]
    texts = [" ".join(rng.choice(tongues[k % 3]) for _ in range(60)) for k in range(300)] + [None]
    docs = table(spark, texts)
    model = language_model.train_language_model(docs.where("doc_id >= 60"))
    rows = language_model.score_documents(docs, model).collect()
    counts = Counter(w for t in texts[60:] for w in [*(t or "").split(), "\n"])
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for r in rows:
        words = [*(texts[r.doc_id] or "").split(), "\n"]
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / total) for w in words))
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
    held = [r for r in rows if r.doc_id < 60]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)


def test_personal_data_rules_equal_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    fits = [
        lambda s, d: True, lambda s, d: all(int(x) <= 255 for x in s.split(".")),
        lambda s, d: 14 <= len(d) <= 19 and pii.passes_luhn(d), lambda s, d: 10 <= len(d) <= 15,
    ]
    rng = random.Random(7)
    for _ in range(5000):
        text = "".join(rng.choice(["1", "4", ".", "@", "a", "-", " ", "+", "(", "b.c", "@x.y", "1.2.3", "255", "4242424242424242"]) for _ in range(rng.randint(0, 25)))
        found = [(m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if fits[k](m[0], re.sub("[^0-9]", "", m[0]))]
        assert pii.rule_spans(text) == sorted(found)


def test_the_shape_field_adds_spans_and_leaves_plain_numbers(spark):
    texts = ["card 4111111111111112 in 2024", "call (555) 555-0199 at 12", "page 17 of 300", None]
    rows = {r.doc_id: r for r in pii.find_personal_data(table(spark, texts)).collect()}
    assert [rows[k].spans for k in range(4)] == ["card:5:21", "phone:5:19", "", ""]
    clean = pii.redact_personal_data(table(spark, texts)).collect()
    assert clean[0].text == "card <card> in 2024" and clean[3].text is None


def test_the_shape_field_reads_what_the_rules_leave(spark):
    texts = [
        "(555) 555-0199, +1 (555) 555-0100", "+1 (555) 555-0100, x_9@host, 12 times", "ann@example.com/555-555-0199",
        "http://10.0.0.1:8080/ 2024",
    ]
    rows = {r.doc_id: r.spans for r in pii.find_personal_data(table(spark, texts)).collect()}
    assert rows == {0: "phone:0:14,phone:16:33", 1: "phone:0:17,email:19:27", 2: "email:0:15,phone:16:28", 3: "ip:7:15"}
    clean = {r.doc_id: r.text for r in pii.redact_personal_data(table(spark, texts)).collect()}
    assert clean[0] == "<phone>, <phone>" and clean[2] == "<email>/<phone>"


def test_fingerprints_follow_edits():
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (300, 3000, 30000)]
    prints = [fingerprint.fingerprint(t.encode()) for t in texts]
    edited = [fingerprint.fingerprint((t[: len(t) // 2] + "new" + t[len(t) // 2 :]).encode()) for t in texts]
    assert (fingerprint.likeness(prints, edited) > 0.85).all()
    assert (fingerprint.likeness(prints, prints) == 1).all()
    assert (fingerprint.likeness(prints, prints[1:] + prints[:1]) < 0.2).all()
    assert fingerprint.likeness([fingerprint.fingerprint(b"")], prints[:1])[0] == 0


def test_secrets_are_told_from_widely_spread_examples(spark):
    key, copied = "Zx9" + "a1B2" * 6, "Qq7" + "c3D4" * 6
    texts = [f"é {key} x", f"see {copied}", f"{copied} again", 'token = "0123456789abcdef0"', "AKIA" + "A1" * 8, None, ""]
    rows = {r.doc_id: r for r in secrets.find_secrets(table(spark, texts, list("abcdefg")), most_owners=1).collect()}
    assert [rows[k].spans for k in range(7)] == ["live:2:29", "example:4:31", "example:0:27", "assign:0:26,hex:9:26", "access:0:20", "", ""]


def test_copies_of_a_text_count_once_and_texts_of_one_source_each(spark):
    # Made-up keys: one in a text that five sources hold, one in 30 texts of a single source.
    key, common = "Zx9" + "a1B2" * 6, "Qq7" + "c3D4" * 6
    texts = [f"my {key}"] * 5 + [f"{common} {k}" for k in range(30)]
    rows = {r.doc_id: r.spans for r in secrets.find_secrets(table(spark, texts, [*"abcde", *"f" * 30])).collect()}
    assert {rows[k] for k in range(5)} == {"live:3:30"}
    assert {rows[k] for k in range(5, 35)} == {"example:0:27"}


def test_licence_notices_are_named_and_other_lines_left(spark):
    model = licenses.train_classifier(spark)
    texts = ["the and\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", "A license plate was lost.", None]
    rows = licenses.find_licenses(table(spark, texts), model).collect()
    assert {(r.doc_id, r.line, r.family) for r in rows} == {(0, 2, "MIT"), (1, 1, "CC-BY-NC")}


def test_wrapped_short_and_neighbouring_licence_notices_are_found(spark):
    texts = [
        "x\n\n// Permission is hereby granted, free of charge, to any person obtaining a copy\n// of this software and associated documentation files",
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:",
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by",
        "MIT License", "Licensed under the MIT license", "Published under CC BY-NC 4.0.",
        "One part:\nReleased under the MIT License.\nThe other:\nLicensed under the Apache License, Version 2.0.",
        "Released under the\n\nMIT", "Released under the new license.",
    ]
    rows = licenses.find_licenses(table(spark, texts), licenses.train_classifier(spark)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in rows) == [
        (0, 3, "MIT"), (1, 1, "BSD"), (2, 1, "GPL"), (3, 1, "MIT"), (4, 1, "MIT"), (5, 1, "CC-BY-NC"), (6, 2, "MIT"), (6, 4, "Apache-2.0"),
    ]


def test_ordinary_licence_notices_outside_the_examples_are_named(spark):
    notices = {
        "Our scripts are offered under the GPLv3.": "GPL",
        "Apache License\nVersion 2.0, January 2004": "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL",
        "All sources in this folder are MIT licensed.": "MIT",
        "You can use the maps under CC BY-SA 3.0 if you name us.": "CC-BY-SA",
        "The parser is covered by the two-clause BSD licence.": "BSD",
        "This file is part of the tool and is licensed under MPL 2.0!": "MPL",
        "Linked parts fall under the GNU Lesser General Public License, version 3.": "LGPL",
        "word " * 500 + "released under the MIT License " + "word " * 500: "MIT",
    }
    others = ["The bakery has a license to sell bread.", "Er fährt mit dem Zug.", "She left MIT in June.", "The permission of the owner is needed.", ""]
    notices["er kam mit dem Zug " * 12 + "\nLicensed under the Apache License, Version 2.0."] = "Apache-2.0"
    rows = licenses.find_licenses(table(spark, [*notices, *others]), licenses.train_classifier(spark)).collect()
    assert {(r.doc_id, r.family) for r in rows} == set(enumerate(notices.values()))
    assert all(0.5 <= r.chance <= 1 and r.line == 1 + (r.doc_id == len(notices) - 1) for r in rows)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice(["lo", "mi", "ra", "ne"]) for _ in range(3)) for _ in range(60)]
    texts = [" ".join(rng.choice(words) for _ in range(40)) + (" you grobnik and vilefex" * (k % 4 == 0)) for k in range(600)]
    docs = table(spark, [*texts, None])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model).where("doc_id >= 400").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in rows if r.doc_id < 600)
    nothing = toxicity.train_toxicity(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, nothing).collect()} == {0.0}


def test_common_sequences_are_left_out_of_block_keys():
    threshold = similarity.Threshold(8, 10)
    rng = np.random.default_rng(5)
    common = np.sort(rng.integers(0, 2**64, 500, np.uint64))
    own = np.sort(rng.integers(0, 2**64, 400, np.uint64))
    quoting = np.union1d(own, common[:40])
    # What is left of both is the same, so in their common size class all keys are.
    assert set(threshold.keys(own, common)) & set(threshold.keys(quoting, common))
    other = np.union1d(rng.integers(0, 2**64, 400, np.uint64), common[:40])
    assert not set(threshold.keys(other, common)) & set(threshold.keys(quoting, common))
    assert set(threshold.keys(own, common[:0])) == set(threshold.keys(own))


def test_a_very_long_word_takes_time_in_proportion():
    start = time.perf_counter()
    (base, spans), = pii.find_spans(["é" * 1_000_000 + " ann@example.com"], pii.default_field())
    assert [s[0] for s in base] == [1_000_001] and time.perf_counter() - start < 20


def test_sketches_part_sets_that_share_a_passage_but_lose_no_link():
    rng = np.random.default_rng(3)
    draw = lambda n: rng.integers(0, 2**64, n, np.uint64)
    passage, threshold = draw(60), similarity.Threshold(8, 10)
    sets = []
    for k in range(40):
        own = np.concatenate([passage, draw(60 + 20 * (k % 9))])
        sets += [np.unique(own), np.unique(np.concatenate([own[: len(own) * 19 // 20], draw(len(own) // 20)]))]
    found = similarity.possible_links([similarity.sketch(s) for s in sets], np.array([len(s) for s in sets]), threshold)
    for a in range(len(sets)):
        for b in range(a):
            if threshold.links(len(sets[a]), len(sets[b]), len(np.intersect1d(sets[a], sets[b]))):
                assert found[a] == found[b]
    assert len(set(found)) == 40
