"""Operators on small corpora, against brute force, exact round trips and hand-stated results.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoenrich.llm import backoff_scores, decontamination, id_matrices, jaccard_join, licenses, page_text, quality, slack_packing, vector_search, web_archive
from geoenrich.llm.jobs import tokenizer_file

DOCS = "doc_id long, text string, score int, node string"  # two columns named as the operators name theirs
SPACE = re.compile("[^\x20\x09-\x0D]+")


def words(text):
    return SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def corpus(seed=3):
    """Random texts with copies, edited copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    say = lambda n: [rng.choice("ba ce di fo gu ha je ki lo mu".split()) + rng.choice("ra se ti no vu".split()) for _ in range(n)]
    passage, texts = say(60), []
    for n in (3, 5, 12, 40, 90, 200):
        for _ in range(4):
            base = say(n)
            texts += [" ".join(base)] * 2
            for _ in range(20 if n == 90 else 4):
                copy = list(base)
                for _ in range(rng.randint(1, 4)):
                    copy[rng.randrange(n)] = say(1)[0]
                texts.append("\n".join(copy))
        texts.append(" ".join(passage + say(n)))
    texts += ["", None, " \t\n", "x", "X", "é È", "word " * 9, " ".join(say(20_000))]
    return [(i, t, 1, "a") for i, t in enumerate(texts)]


def test_similar_groups_equal_brute_force(spark):
    rows = corpus()
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_of_each_group_stays_and_repeated_rows_and_null_ids_are_defined(spark):
    text = "one two three four five six seven"
    rows = [(4, text, 1, "a"), (2, text, 1, "b"), (2, text, 1, "b"), (None, text, 1, "c"), (7, None, 1, "d"), (8, None, 1, "e")]
    kept = jaccard_join.one_of_each_group(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "score", "node"]
    assert sorted(r.node for r in kept.collect()) == ["b", "c", "d", "e"]


def test_backoff_scores_equal_brute_force(spark):
    rows = corpus(5)[-60:]
    counts = [collections.Counter() for _ in range(3)]
    for _, text, *_ in rows:
        w = words(text)
        for n in (1, 2, 3):
            counts[n - 1].update(tuple(w[k:k + n]) for k in range(len(w) - n + 1))
    total = sum(counts[0].values())

    def score(w):
        out = 0.0
        for k in range(len(w)):
            for n in range(min(3, k + 1), 0, -1):
                gram = tuple(w[k - n + 1:k + 1])
                if n == 1:
                    out += math.log(max(counts[0][gram] - 1, 1) / (total - 1))
                elif counts[n - 1][gram] > 1:
                    out += math.log((counts[n - 1][gram] - 1) / (counts[n - 2][gram[:-1]] - 1))
                    break
                else:
                    out += math.log(0.4)
        return out
    found = {r.doc_id: r for r in backoff_scores.backoff_scores(spark.createDataFrame(rows, DOCS)).collect()}
    assert found.keys() == {r[0] for r in rows}
    for i, text, *_ in rows:
        assert found[i].n_words == len(words(text)) and found[i].log_score == pytest.approx(score(words(text)), abs=1e-6)
        assert (found[i].perplexity is None) == (not words(text))


def test_benchmark_passages_are_found_and_others_are_not(spark):
    rng = random.Random(1)
    say = lambda n: ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]
    item, other, short = say(40), say(25), say(3)
    edited = item[:20] + ["changed"] + item[21:]
    rows = [(1, " ".join(say(50) + item + say(9)), 1, ""), (2, "\n".join(edited).upper(), 1, ""), (3, " ".join(say(300)), 1, ""),
            (4, " ".join(item[:20] + say(20)), 1, ""), (5, None, 1, ""), (6, "", 1, ""), (None, " ".join(item), 1, ""), (7, " ".join(short), 1, ""),
            (1, " ".join(say(5) + other), 1, "")]
    items = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None), (13, " "), (14, " ".join(short)), (14, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(spark.createDataFrame(rows, DOCS), items).collect()}
    assert found.keys() == {(1, 10), (2, 10), (7, 14), (1, 11)}
    assert (found[1, 10].first_word, found[1, 10].n_words, found[1, 10].similarity) == (50, 40, pytest.approx(1))
    assert 0.8 < found[2, 10].similarity < 1
    assert decontamination.contaminated(spark.createDataFrame(rows, DOCS), items.limit(0)).isEmpty()


def test_every_cut_benchmark_passage_above_the_threshold_is_found(spark):
    rng = random.Random(6)
    say = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    items = [say(60) for _ in range(300)]
    docs = [(i, " ".join(say(7) + item[:50] + say(30)), 1, "") for i, item in enumerate(items)]  # 46 of 56 shingles stay
    found = decontamination.contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word, round(r.similarity, 6)) for r in found.collect()} == {(i, i, 7, round(46 / 56, 6)) for i in range(300)}


def test_fingerprints_find_what_the_exact_index_finds(spark):
    rng = random.Random(9)
    say = lambda n: [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnprst") for _ in range(n)]
    opening = say(6)  # shared by many items, so its shingles weigh little
    items = [(opening if i % 3 else []) + say(rng.randint(9, 50)) for i in range(150)]
    texts = []
    for item in items * 3:
        copy = list(item)
        for _ in range(rng.randint(0, max(1, len(item) // 25))):
            copy[rng.randrange(len(copy))] = say(1)[0]
        keep = len(copy) - rng.randint(0, len(copy) // 8)
        texts.append(" ".join(say(rng.randint(0, 30)) + copy[:keep] + say(rng.randint(0, 30))))
    docs = spark.createDataFrame([(i, text, 1, "") for i, text in enumerate(texts)] + [(9999, " ".join(say(20_000)), 1, "")], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    by_fingerprint, by_index = (set(decontamination.contaminated(docs, benchmark, exact=exact).collect()) for exact in (False, True))
    assert by_fingerprint == by_index
    assert 200 < len(by_index) < 450  # some copies are changed beyond the threshold
    assert decontamination.contaminated(docs.limit(0), benchmark).isEmpty()


def test_files_take_their_own_licence_or_the_nearest_one_above(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Some words.\nLicensed under the Apache License, Version 2.0.\nMore words."),
            ("a/x.py", "code"), ("a/b/c/d.py", None), ("a/b/own.py", "Licensed under CC BY-NC 4.0."), ("z.py", "A licence to do as you like with this and all that."),
            (None, "Released under the MIT License."), ("a/x.py", "code")]
    found = [(r.path, r.license, r.found_in) for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()]
    assert sorted(found) == sorted([("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/COPYING", "Apache-2.0", "a/b/COPYING"), ("a/x.py", "MIT", "a/LICENSE"), ("a/x.py", "MIT", "a/LICENSE"),
                                    ("a/b/c/d.py", "Apache-2.0", "a/b/COPYING"), ("a/b/own.py", "CC-BY-NC-4.0", "a/b/own.py"), ("z.py", None, None)])


def test_an_unknown_licence_file_ends_inheritance(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("own/LICENSE.txt", "All rights reserved."), ("own/a/b.py", "code"), ("src/license_test.go", "code"), ("src/c.go", "code"),
            ("two/LICENSE", "All rights reserved."), ("two/LICENSE-MIT", "Released under the MIT License."), ("two/d.py", "code")]
    found = {r.path: (r.license, r.found_in) for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert (found["own/a/b.py"], found["own/LICENSE.txt"]) == ((None, "own/LICENSE.txt"),) * 2
    assert (found["src/c.go"], found["two/d.py"]) == (("MIT", "LICENSE"), ("MIT", "two/LICENSE-MIT"))


def test_licence_texts_are_told_from_their_neighbours(spark):
    gnu = lambda name, version, sign=";": (f"/*\n * This program is free software{sign} you can redistribute it and/or modify\n * it under the terms of the GNU {name} Public License as published by\n"
                                           f" * the Free Software Foundation; either version {version} of the License, or\n * (at your option) any later version.\n *\n * It comes without any warranty.\n */\nint x;")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
           "1. Redistributions of source code must retain the above copyright notice.\n")
    texts = [("GPL-2.0", gnu("General", 2)), ("GPL-3.0", gnu("General", 3, ":")), ("LGPL-2.1", gnu("Lesser General", "2.1")), ("LGPL-3.0", gnu("Lesser General", 3)), ("AGPL-3.0", gnu("Affero General", 3)),
             ("GPL-2.0", "   GNU GENERAL PUBLIC LICENSE\n     Version 2, June 1991\n\n Copyright (C) 1989, 1991"), ("GPL-3.0", "   GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright"),
             ("LGPL-3.0", "   GNU LESSER GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n"), ("Apache-2.0", "   Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n TERMS"),
             ("BSD-2-Clause", bsd), ("BSD-3-Clause", bsd + "2. Neither the name of the holder nor the names of others may be used to endorse\n   or promote products."),
             ("MIT", "# SPDX-License-Identifier: MIT\n"), ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */"), ("MIT OR Zlib", "<!-- SPDX-License-Identifier: MIT OR Zlib -->"),
             ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."), (None, "Licensed under the Apache License, Version 1.1.")]
    found = licenses.file_licenses(spark.createDataFrame([(str(k), text) for k, (_, text) in enumerate(texts)], "path string, text string")).collect()
    assert {int(r.path): r.license for r in found} == {k: name for k, (name, _) in enumerate(texts)}


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<nav><a href=x>Home</a></nav>", ""),
    ("<article><h1>Tea &amp; milk</h1><p>Pour  it\n in.<br>Stir.<p>Wait a while.</article><footer>&copy; us</footer>", "Tea & milk\n\nPour it in. Stir.\n\nWait a while."),
    ("<header><h1>Site</h1></header><div class='side sidebar'><p>Read these posts too, they are good.</p></div><main><p>Body text, which is what we want here.</p>"
     "<div id=comments><article><p>Nice one, I read all of it.</p></article></div></main>", "Body text, which is what we want here."),
    ("<script>if (a < b) { x = '</p>'; }</script><div><p>A page without any article element still has a text of its own.</p><p>Short end.</p></div>",
     "A page without any article element still has a text of its own.\n\nShort end."),
    ("<div><p>This is the first long line of a page, and it says what the rest is about, in more words than it would need.</p><p>Two eggs</p><p>Some milk</p>"
     "<p>This is the last long line of the page, and it says once more what was said above, in about as many words as the first.</p></div>",
     "This is the first long line of a page, and it says what the rest is about, in more words than it would need.\n\nTwo eggs\n\nSome milk\n\n"
     "This is the last long line of the page, and it says once more what was said above, in about as many words as the first."),
    ("<article><p>All of this was said before.</p><ul><li><a href=a>The first source</a></li><li><a href=b>The second source</a></li></ul></article><ul><li><a href=c>Home</a></li></ul>",
     "All of this was said before.\n\nThe first source\n\nThe second source"),
    ("<div class='content-sidebar-wrap'><main><article class='post tag-share'><p>The text that people came here for.</p></article></main>"
     "<div class=sidebar><article><p>Another story, told in short.</p></article></div></div>", "The text that people came here for."),
])
def test_main_text(html, text):
    assert page_text.main_text(html) == text


def test_minimum_cut_equals_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randint(1, 8)
        ratings = [rng.uniform(-2, 2) for _ in range(n)]
        ties = [(rng.randrange(n), rng.randrange(n), rng.uniform(0, 2)) for _ in range(2 * n)]
        cost = lambda kept: sum(abs(r) for r, k in zip(ratings, kept) if (r > 0) != k) + sum(c for a, b, c in ties if kept[a] != kept[b])
        least = min(cost([bool(bits >> k & 1) for k in range(n)]) for bits in range(1 << n))
        assert cost(page_text.minimum_cut(ratings, ties)) == pytest.approx(least)


def test_archive_round_trip_with_segments_and_revisits(spark, scratch):
    long, big = "é<p>\r\n\r\nWARC/1.1\r\n" * 9_000, "same " * 300
    rows = [(1, "http://a b", long), (2, None, None), (3, "u", big), (4, "u", big), (9, "u", big), (5, "u", "tiny"), (6, "u", "tiny"), (6, "u", "tiny")]
    path = os.path.join(scratch, "warc")
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = web_archive.read_archive(spark, path).collect()
    by_page = {int(r.record_id.split(":")[2]): r for r in found}
    assert len(found) == 7 and all(r.intact for r in found)
    for page, _, html in rows:
        body = (html or "").encode()
        assert (by_page[page].payload_bytes, by_page[page].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert by_page[page].payload == (None if page in (3, 4) else body)
    assert {p: r.refers_to.split(":")[2] for p, r in by_page.items() if r.record_type == "revisit"} == {3: "9", 4: "9"}
    assert web_archive.unchunked(web_archive.chunked(b"x" * 20_000)) == b"x" * 20_000 and web_archive.unchunked(b"5\r\nab") is None


def test_packed_pieces_are_whole_gapless_and_few(spark):
    from tokenizers import Tokenizer

    rows = corpus(8) + [(None, "no id", 1, ""), (0, "again", 1, "")]
    found = slack_packing.pack_documents(spark.createDataFrame(rows, DOCS), tokenizer_file(), capacity=256).collect()
    tokenizer, expected = Tokenizer.from_file(tokenizer_file()), collections.Counter()
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.update((i, k // 256, k, len(ids[k:k + 256]), zlib.crc32(ids[k:k + 256])) for k in range(0, len(ids), 256))
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    rows_of = collections.defaultdict(list)
    for r in found:
        rows_of[r.sequence_id].append((r.offset, r.length))
    for parts in rows_of.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(rows_of) <= len(id_matrices.best_fit([r.length for r in found], 256))


def test_matrices_give_back_every_document(spark):
    from tokenizers import Tokenizer

    rows = corpus(9)
    found = id_matrices.token_matrices(spark.createDataFrame(rows, DOCS).repartition(3), tokenizer_file(), vocabulary=49_408, capacity=128).collect()
    pieces = collections.defaultdict(dict)
    for r in found:
        ids, places = np.frombuffer(r.token_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(places) == 128 and r.cumulative_lengths[-1] == r.length
        for s, a, b in zip(r.segments, r.cumulative_lengths, r.cumulative_lengths[1:]):
            assert places[a:b].tolist() == list(range(b - a))
            pieces[s.doc_id][s.start] = ids[a:b].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i, text, *_ in rows:
        assert [x for _, part in sorted(pieces[i].items()) for x in part] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in np.concatenate([rng.normal(c, 0.1, (60, 6)) for c in (-1, 0, 2)])]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(180 + i, vectors[0], 1) for i in range(30)]
    odd = [(500, None, 1), (550, [1.0, None] * 3, 1), (600, [math.nan] * 6, 1), (None, [1.0] * 6, 1), (650, [math.inf] * 6, 1)]
    found = vector_search.nearest_by_inner_product(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int"), F.col("vec_id") % 10 == 0)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    expected = {(q, k, i, s) for q in whole if q % 10 == 0
                for k, (s, i) in enumerate(((-s, i) for s, i in sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]), 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_quality_of_held_out_documents(spark, data_root):
    from geoenrich.llm import jobs

    folder = os.path.join(data_root, "sf0.01")
    found = jobs.document_quality(spark, folder).join(jobs.read_table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.95 * len(found)


def test_quality_without_labels_or_words(spark):
    docs = spark.createDataFrame([(1, None, 1, ""), (2, "", 1, ""), (None, "some words", 1, "")], DOCS)
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert [r.score for r in quality.score(docs, model).collect()] == [0.5] * 3
    assert quality.keep_good(docs, model).columns == docs.columns


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    for result in (jaccard_join.similar_groups(docs), backoff_scores.backoff_scores(docs), slack_packing.pack_documents(docs, tokenizer_file()),
                   id_matrices.token_matrices(docs, tokenizer_file(), vocabulary=49_408), page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
                   vector_search.nearest_by_inner_product(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)),
                   licenses.file_licenses(spark.createDataFrame([], "path string, text string"))):
        assert result.isEmpty()
