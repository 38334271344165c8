"""Operators over documents against brute-force versions and exact round trips.
All texts here are made up for the tests."""

import hashlib
import random
import string
import zlib

import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from eodspark.llm import bpe, compression, licenses, mixing, quality, simhash, toxicity
from eodspark.llm.components import connected_components
from eodspark.llm.learning import id_remainder, labelled_sample

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = "river stone light paper garden window morning silver quiet market engine letter forest copper yellow".split()
ODD = [None, "", " ", "\n\n", "one", "a b", "  two  words ", "x" * 300_000, "don't we'll 'tis ''s 's !'s \n's", "日本語 ١٢ ½"]


def prose(seed, words=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) * (draw.random() < 0.2) for _ in range(words))


def varied(seed, words):
    """Words of random syllables, about as predictable as running text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["the", "in", "er", "an", "re", "on", "at", "ou", "st", "en", "nd", "ti"])
                            for _ in range(draw.randrange(1, 4))) for _ in range(words))


def documents(spark, texts):
    """Documents with clashing extra columns."""
    rows = [(i, text, "s%d" % (i % 3) if i % 7 else None, "extra", 5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fingerprint string, size int")


def test_split_equals_pattern_on_random_strings():
    ranks = bpe.default_ranks()
    words = bpe.vocabulary(ranks)
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, special_tokens={}, mergeable_ranks={t: r for r, t in words.tokens.items()})
    draw = random.Random(3)
    letters = "ab Z'sstmdrevel 12½٣\n\t\r  \x85\x1c!?.-é日\U0001f600́"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(3000)]
    texts += [text or "" for text in ODD]
    assert [x.tolist() for x in words.encode(texts)] == [whole.encode_ordinary(text) for text in texts]


def test_encode_and_decode_columns(spark):
    ranks = bpe.default_ranks()
    rows = (bpe.encode(documents(spark, ODD), ranks, ("doc_id", "size"))
            .withColumn("back", bpe.decode(F.col("ids"), ranks)).collect())
    assert len(rows) == len(ODD)
    for row in rows:
        plain = (ODD[row.doc_id] or "").encode()
        assert bytes(row.back) == plain
        assert (row.ends[-1] if row.ends else 0) == len(plain)
        assert len(row.ids) == len(row.ends)
    assert bpe.encode(documents(spark, []), ranks).count() == 0


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    groups = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if groups[b] < groups[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    groups[a], changed = groups[b], True
    return groups


def test_near_duplicates_equal_brute_force(spark):
    texts = ODD[:8] + [prose(i) for i in range(15)]
    for base in range(6):
        for copy in range(5):
            words = prose(base, 400).split()
            words[copy * 7] = "changed"
            texts.append(" ".join(words))
    texts += [texts[10]] * 20
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {i: brute_fingerprint(text) for i, text in enumerate(texts)}
    assert {i: r.fingerprint % 2 ** 64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == brute_groups(prints)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_links_in_split_cells_lose_no_group(spark, monkeypatch):
    """Fingerprints around one centre, in cells that are dealt into blocks."""
    monkeypatch.setattr(simhash, "CELL_ROWS", 8)
    draw = random.Random(5)
    prints = {0x1234567812345678 ^ sum(1 << b for b in draw.sample(range(63), draw.randrange(6))) for _ in range(150)}
    nodes = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    stars = {r.node: r.component for r in connected_components(simhash.links(nodes)).collect()}
    expected = brute_groups({x: x for x in prints})
    assert {x: stars.get(x, x) for x in prints} == expected


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)]
    draw = random.Random(1)
    draw.shuffle(chain)
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(2, 61)}, 101: 100}


def brute_mix(sizes):
    """Targets by repeated sharing of what is over the limits."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and free:
        share = left / sum(weight[x] for x in free)
        left = 0.0
        for name in list(free):
            target[name] += share * weight[name]
            if target[name] >= 3 * sizes[name]:
                left += target[name] - 3 * sizes[name]
                target[name] = 3.0 * sizes[name]
                free.discard(name)
    return target


def test_mix_reaches_targets(spark):
    rows = [(i, prose(i, 5 + i % 40), [None, "a", "b", "b", "b", "b", "c", "é"][i % 8] if i % 50 else "tiny") for i in range(600)]
    rows += [(600, None, "a"), (601, "", "empty"), (602, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clash"))
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")))
    found = mixed.select("doc_id", "source", "mix.*").toPandas()
    sizes = found.groupby("source", dropna=False)["size"].sum()
    sizes = {None if pd.isna(k) else k: int(v) for k, v in sizes.items()}
    expected = brute_mix(sizes)
    for name, part in found.groupby("source", dropna=False):
        name = None if pd.isna(name) else name
        assert part.target.iloc[0] == pytest.approx(expected[name])
        assert part.source_size.eq(sizes[name]).all()
        assert abs(part.taken.sum() - expected[name]) <= part["size"].max() / 2 + 1e-6
        assert (part.taken <= 3 * part["size"]).all()
    assert all(0 <= moment <= 1 for moments in found.moments for moment in moments)
    order = mixing.training_order(mixed)
    assert order.columns == docs.columns and order.count() == found.moments.map(len).sum()
    assert mixing.mix(docs.limit(0), F.lit(1)).count() == 0


def test_moment_inverts_the_schedule(spark):
    shares = [0.0, 0.1, 0.3, 0.5, 0.8, 0.999]
    schedule = [0.5, 1.0, 1.5]
    frame = spark.createDataFrame([(x,) for x in shares], "share double")
    for share, moment in frame.select("share", mixing._moment(F.col("share"), schedule)).collect():
        # The weight rises evenly from 0.5 to 1.5, so demand is t / 2 + t^2 / 2.
        assert moment / 2 + moment ** 2 / 2 == pytest.approx(share)


def test_quality_rules(spark):
    loop = "the same few words " * 60
    noise = " ".join(hashlib.sha512(str(i).encode()).hexdigest() for i in range(40))
    long_tail = varied(1, 3000) + " " + " ".join("ab%d" % (i % 9) for i in range(9000))
    texts = [varied(1, 200), loop, noise, "a#b\na#b\n\n\nc a#b", long_tail, None, ""]
    rows = {r.doc_id: r for r in compression.quality_rules(documents(spark, texts)).collect()}
    assert rows[0].kept and not rows[0].base_failed
    assert rows[1].base_failed and not rows[1].in_band and rows[1].n_repeat_words == 240
    assert not rows[4].in_band
    assert (rows[3].n_words, rows[3].word_chars, rows[3].n_symbols, rows[3].n_dup_lines, rows[3].n_repeat_words) == (4, 10, 3, 1, 0)
    assert not rows[5].kept and rows[5].n_words == 0 and rows[6].ratio == 1.0
    assert compression.quality_rules(documents(spark, [])).count() == 0


def encoded(seed, words):
    """Words of random letters and digits, as in encoded data."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(string.ascii_letters + string.digits, k=12)) for _ in range(words))


def test_compression_bands_follow_the_documents(spark):
    """A third of a text, or one of its four chunks, is encoded data."""
    ordinary = [varied(i, 1000 + 5 * i) for i in range(300)]
    mixed = [varied(1000 + i, 800) + " " + encoded(i, 120) for i in range(5)]
    one_chunk = varied(2000, 1850) + " " + encoded(9, 400) + " " + varied(2001, 500)
    found = compression.quality_rules(documents(spark, ordinary + mixed + [one_chunk])).orderBy("doc_id").collect()
    assert not any(row.base_failed for row in found)
    assert sum(row.kept for row in found[:300]) >= 297
    assert not any(row.kept for row in found[300:])
    assert 0 < found[-1].bad_chunks < 1


def labelled(spark, good, bad, column):
    texts = [good(i) for i in range(150)] + [bad(i) for i in range(150)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i >= 150)) for i in range(300)] + [(1, None), (9999, 1)], f"doc_id long, {column} int")
    return docs, labels


def held_out_accuracy(docs, labels, model, column, learn):
    found = docs.join(labels.filter(~learn & F.col(column).isNotNull()), "doc_id").select(column, model.score(F.col("text")).alias("s"))
    return found.agg(F.avg(((F.col("s") >= 0.5).cast("int") == F.col(column)).cast("int"))).first()[0]


def test_quality_classifier(spark):
    docs, labels = labelled(spark, lambda i: "BUY NOW!! " * (20 + i % 9), lambda i: prose(i, 60 + i), "quality")
    learn = id_remainder(3) != 1
    model = quality.fit(labelled_sample(docs, labels, "quality", learn))
    assert held_out_accuracy(docs, labels, model, "quality", learn) > 0.95
    scores = documents(spark, ODD).select(model.score(F.col("text")).alias("s")).toPandas().s
    assert scores.between(0, 1).all()
    empty = quality.fit(labelled_sample(docs, labels.limit(0), "quality", learn))
    assert documents(spark, [None, "a b"]).select(empty.score(F.col("text"))).first()[0] == 0.5


def test_toxicity_learns_terms_and_their_near_forms(spark):
    insults = ["numbskullish", "blockheaded", "dunderhead"]
    docs, labels = labelled(spark, prose, lambda i: prose(i, 40) + f" you {insults[i % 3]} " + prose(i + 1, 40), "toxic")
    learn = id_remainder(5) != 0
    model = toxicity.fit(labelled_sample(docs, labels, "toxic", learn))
    assert held_out_accuracy(docs, labels, model, "toxic", learn) == 1.0
    lexicon = toxicity.Lexicon(insults, insults, ["dunderheap"])
    assert [lexicon.match(w) for w in ("dunderhead", "dunderheads", "dunderhed", "dumderhead", "dunnderhead", "dunderheap", "thunderbird", "")] == [2, 2, 1, 1, 1, 0, 0, 0]
    assert lexicon.evidence("you dunderhead") == (1, 0, 0, 2)
    assert lexicon.evidence('he shouted "dunderhead" twice') == (0, 0, 1, 3)
    assert lexicon.evidence(None) == (0, 0, 0, 0)
    around = prose(901, 900), prose(902, 900)
    trials = {"plain": insults[0], "misspelled": f"dumderhead you dunderhea", "quoted": f'he said "{insults[0]}" and left', "none": ""}
    held = spark.createDataFrame([(kind, f"{around[0]} you {text} {around[1]}") for kind, text in trials.items()], "kind string, text string")
    scores = dict(held.select("kind", model.score(F.col("text"))).collect())
    assert min(scores["plain"], scores["misspelled"]) >= 0.5 > max(scores["quoted"], scores["none"])
    nothing = toxicity.fit(labelled_sample(docs, labels.limit(0), "toxic", learn))
    assert documents(spark, ODD).select(nothing.score(F.col("text")).alias("s")).filter("s >= 0.5").count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    draw = random.Random(9)
    terms = ["".join(draw.choice("abc") for _ in range(7)) for _ in range(6)]
    lexicon = toxicity.Lexicon(terms, terms)
    for _ in range(3000):
        word = "".join(draw.choice("abc") for _ in range(draw.randrange(1, 10)))
        near = any(edit_distance(word, term) <= 1 for term in terms)
        assert lexicon.match(word) == (2 if word.startswith(tuple(terms)) else int(near)), word


def test_split_follows_crc32(spark):
    found = spark.range(50).select("id", id_remainder(3, "id")).collect()
    assert all(rest == zlib.crc32(str(i).encode()) % 3 for i, rest in found)


def test_license_notices(spark):
    texts = [prose(1) + "\nLicensed under the Apache License, Version 2.0.", prose(2),
             "He lost his driving license in the forest.", None, "", "Released under the MIT License.\n" + prose(3) + "\nLicensed under CC BY-NC 4.0."]
    found = licenses.scan(documents(spark, texts * 2), licenses.fit(spark)).filter("confirmed").collect()
    assert sorted((r.doc_id % 6, r.paragraph, r.family) for r in found) == sorted(
        2 * [(0, 1, "apache"), (5, 0, "mit"), (5, 2, "cc-by-nc")])


def test_wrapped_notices_are_one_and_other_licenses_unknown(spark):
    """The last notices are of licences that the model was not shown."""
    wrapped = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
               "documentation files, to deal\nin the Software without restriction, including without limitation the rights\nto use, "
               "copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software")
    texts = [f"{prose(1)}\n\n{wrapped}\n\n{prose(2)}", "Licensed under the Open Software License version 3.0.",
             "Released under the European Union Public Licence, version 1.2.", "Licensed under the PostgreSQL License.",
             "This file is released under the Academic Free License.", "Licensed under the Universal Permissive License."]
    found = licenses.scan(documents(spark, texts), licenses.fit(spark)).collect()
    assert [(r.doc_id, r.family, r.confirmed, r.text) for r in found] == [(0, "mit", True, wrapped)]
