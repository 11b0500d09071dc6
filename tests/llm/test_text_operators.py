"""Text operators against plain versions, on rows made up for these tests, odd ones included."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetspark.llm.components import connected_components
from fleetspark.llm.html_text import extract_main_text, label_counts, main_text, token_weights
from fleetspark.llm.licenses import detect_licenses
from fleetspark.llm.mixing import capped_shares, cheapest_flow, mix_sources, mixed_documents, word_count
from fleetspark.llm.packing import pack_documents, plan_sequences
from fleetspark.llm.secrets import scan_versions, without_secrets
from fleetspark.llm.simhash import block_masks, fingerprint, near_duplicates, one_per_group
from fleetspark.llm.token_counts import count_in_chunks, token_counts
from fleetspark.llm.tokenizing import TextEncoder, encoder, vocabulary_path
from fleetspark.llm.toxicity import calibrating_fifth, fit_toxicity, without_toxic

SCHEMA = "doc_id bigint, text string, lang string, source string, fingerprint string, score string"
PROSE = " ".join(f"word{i % 97} thing{i % 89} of{i % 83}" for i in range(400))


def table(spark, texts, source="a"):
    """Rows with columns that clash with names the operators use."""
    return spark.createDataFrame([(i, text, "en", source, "own", "own") for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path("word_bpe_49k.json")


ODD = [None, "", "   \n", "one", "É ß 中文 ̈x", PROSE, PROSE, PROSE + " end", "x" * 5000]


def test_fingerprint_links_follow_bit_distance(spark):
    rows = near_duplicates(table(spark, ODD)).collect()
    prints = {row.doc_id: row.fingerprint for row in rows}
    assert prints == {i: fingerprint(text) for i, text in enumerate(ODD)}
    assert prints[0] == prints[1] == prints[2] == 0
    groups = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            close = [j for j in prints if bin((prints[i] ^ prints[j]) & (2**64 - 1)).count("1") <= 4]
            groups[i] = min(groups[j] for j in close)
    assert {row.doc_id: row.component_id for row in rows} == groups
    kept = one_per_group(table(spark, ODD).unionByName(table(spark, [PROSE]).withColumn("doc_id", F.lit(None).cast("bigint"))))
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id is not None) == sorted(set(groups.values()))
    assert near_duplicates(table(spark, [])).count() == 0


def test_texts_that_share_an_id_stand_for_their_own_groups(spark):
    other = " ".join(f"quite{i} another{i} text{i}" for i in range(90))
    docs = table(spark, [PROSE, PROSE, other]).withColumn("doc_id", F.when(F.col("text") == PROSE, F.col("doc_id")).otherwise(F.lit(0).cast("bigint")))
    kept = one_per_group(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in kept.collect()) == sorted([(0, PROSE), (0, other)])


def test_block_masks_catch_every_close_pair():
    for rows in (10, 10**7, 10**12):
        masks = block_masks(4, rows)
        for bits in ((0, 1, 2, 3), (0, 17, 40, 63), (5, 22, 23, 51)):
            other = sum(1 << b for b in bits)
            assert any(other & mask & (2**64 - 1) == 0 for mask in masks)


def test_components_of_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_secret_positions_and_incremental_ledger(spark, tmp_path):
    # Credentials made up for this test.
    texts = ["é token=abc123xyz, PASSWORD: 'hunter22'", "AKIA" + "Z9" * 9 + " " + "0af" * 9, "secret=token: abcdefgh", None, "clean"]
    ledger = str(tmp_path / "ledger")
    rows = {row.doc_id: [(s.kind, s.start, s.stop) for s in row.spans] for row in scan_versions(table(spark, texts), ledger).collect()}
    assert rows == {
        0: [("assign", 2, 17), ("assign", 19, 38)],
        1: [("access", 0, 22), ("hex", 23, 50)],
        2: [],
        3: [],
        4: [],
    }
    again = scan_versions(table(spark, texts + texts[:1]), ledger).collect()
    assert Counter(len(row.spans) for row in again) == Counter([2, 2, 2, 0, 0, 0])
    scanned = spark.read.parquet(f"{ledger}/findings")
    assert scanned.count() == scanned.distinct().count()
    assert spark.read.parquet(f"{ledger}/scans").count() == len(texts)
    assert sorted(row.text or "" for row in without_secrets(table(spark, texts), str(tmp_path / "other")).collect()) == ["", "clean", texts[2]]


def test_license_phrases_are_found_where_they_stand(spark):
    notice = "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the following conditions are met"
    texts = ["Released under the MIT License. mit-license", "GNU General Public License and apache\nlicense", notice, "general public", None]
    rows = {row.doc_id: row for row in detect_licenses(table(spark, texts)).collect()}
    assert [(rows[i].n_base, rows[i].first_word, rows[i].last_word, rows[i].base_labels) for i in rows if i < 2 or i > 2] == [
        (2, 3, 5, "mit"), (2, 1, 5, "apache,gpl"), (0, None, None, ""), (0, None, None, "")]
    assert (rows[2].labels, rows[2].n_base, rows[4].n_words) == ("bsd", 0, 0) and 0.5 <= rows[2].score <= 1


def test_token_counts_and_packing_round_trip(spark, vocabulary):
    library = encoder(vocabulary).tokenizer
    ids = {i: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(ODD)}
    counts = token_counts(table(spark, ODD), vocabulary, limit=100, huge_chars=700)
    assert {row.doc_id: (row.n_bytes, row.n_tokens) for row in counts.collect()} == {
        i: (len((text or "").encode()), len(ids[i])) for i, text in enumerate(ODD)}
    pieces = pack_documents(table(spark, ODD), vocabulary, capacity=256, with_ids=True).collect()
    whole = {i: b"" for i in ids}
    for row in sorted(pieces, key=lambda row: row.piece):
        assert row.start == len(whole[row.doc_id]) // 4 and row.ids_crc32 == zlib.crc32(row.ids)
        whole[row.doc_id] += bytes(row.ids)
    assert whole == {i: b"".join(x.to_bytes(4, "little") for x in [*ids[i], 1]) for i in ids}
    for sequence in {row.sequence_id for row in pieces}:
        at = 0
        for row in sorted((row for row in pieces if row.sequence_id == sequence), key=lambda row: row.offset):
            assert row.offset == at
            at += row.length
        assert at <= 256
    assert pack_documents(table(spark, []), vocabulary).count() == 0


def test_chunked_counts_equal_whole_counts(vocabulary):
    library = encoder(vocabulary).tokenizer
    for text in ("ab" * 3000 + " c" * 900, PROSE, "don't <|endoftext|> " * 200):
        assert count_in_chunks(library, text, chunk=500, overlap=8) == len(library.encode(text, add_special_tokens=False).ids)


def test_plan_uses_every_piece_and_stays_near_the_bound():
    histogram = {length: 1 + (length * 7919) % 13 for length in range(1, 257)}
    plan = plan_sequences(histogram, 256)
    used = Counter()
    for lengths, count in plan:
        assert sum(lengths) <= 256
        used.update({length: n * count for length, n in Counter(lengths).items()})
    assert used == histogram
    assert sum(count for _, count in plan) <= 1.05 * sum(length * n for length, n in histogram.items()) / 256


def test_mix_meets_targets_without_overuse(spark):
    docs = table(spark, ["w " * (i % 9) for i in range(300)], "a").unionByName(table(spark, ["w " * 3] * 40, "b")).unionByName(table(spark, [None, "x"], None))
    rows = mix_sources(docs, F.array("source"), word_count(F.col("text"))).collect()
    assert len(rows) == 342 and all(row.taken <= 3 * row.size for row in rows)
    for source in {tuple(row.pattern) for row in rows}:
        mine = [row for row in rows if tuple(row.pattern) == source]
        assert abs(sum(row.taken for row in mine) - mine[0].target) <= 2
    again = mix_sources(docs, F.array("source"), word_count(F.col("text"))).collect()
    assert Counter(map(str, rows)) == Counter(map(str, again))
    assert mixed_documents(docs, F.array("source"), word_count(F.col("text"))).columns == docs.columns


def test_long_documents_do_not_end_the_draw(spark):
    docs = table(spark, ["w " * (3000 if i % 10 == 0 else 7 + i % 5) for i in range(400)], "a").unionByName(table(spark, ["w " * 9] * 9000, "b"))
    for seed in (1, 2, 3):
        rows = mix_sources(docs, F.array("source"), word_count(F.col("text")), weights=(1.0, 3.0), seed=seed).where("source_size > 100000").collect()
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 6


def test_flow_prefers_single_use_and_reroutes():
    flow = cheapest_flow({"ab": 10, "a": 10}, {"ab": ["a", "b"], "a": ["a"]}, {"a": 10, "b": 10})
    assert flow == {("ab", "b"): 10, ("a", "a"): 10}
    assert capped_shares({"x": 1, "y": 100}, {"x": 5, "y": 1}, 101) == {"x": 3, "y": 98}


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    # A page made up for this test.
    body = "<p>First&nbsp;line of &amp;amp; text<br>goes on.</p><div class='comments'><p>Nice!</p></div><p>Second <b>para</b>graph here.</p>"
    page = f"<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav>%s<footer>(c)</footer><script>var a='<p>';</script></body>"
    pages = [page % f"<article><h1>Title</h1>{body}</article>", page % f"<div><h1>Title</h1>{body}</div>", None, ""]
    rows = {row.doc_id: row.text for row in extract_main_text(table(spark, pages).withColumnRenamed("text", "html")).collect()}
    assert rows[0] == "Title\n\nFirst line of &amp; text goes on.\n\nSecond paragraph here."
    assert "Second paragraph here." in rows[1] and "Nice" not in rows[1] and "Home" not in rows[1]
    assert rows[2] == rows[3] == ""


# Pages made up for these tests.
NAV, STORY = "<nav><a href='/'>Home</a></nav>", "<h1>A title</h1>" + "<p>Plain words that tell the story one after another.</p>" * 9
STORY_TEXT = "\n\n".join(["A title", *["Plain words that tell the story one after another."] * 9])


@pytest.fixture(scope="module")
def weights():
    return token_weights(label_counts(f"<html><body>{NAV}<article>{STORY}</article></body></html>"))


def test_main_text_does_not_depend_on_article_marks(spark, data_dir, weights):
    cards = "<article><a href='/b'>Another story</a></article>" * 3
    assert main_text(f"{NAV}<div>{STORY}</div><ul><li>{cards}</li></ul>", weights).startswith(STORY_TEXT)
    assert main_text(f"{NAV}<article> </article><div>{STORY}</div>", weights) == STORY_TEXT
    pages = [row.html for row in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").orderBy("page_id").collect()]
    learned = token_weights(sum((label_counts(html) for html in pages[::2]), Counter()))
    for html in pages[1::2]:
        inside = html[html.index("<article>") : html.index("</article>")]
        bare = html.replace("<article>", "<div>").replace("</article>", "</div>")
        assert main_text(bare, learned) == main_text(inside, learned) != ""


@pytest.mark.parametrize(
    "page",
    [
        f"{NAV}<div class='content with-sidebar'>{STORY}</div>",
        f"<form action='/'>{NAV}{STORY}</form>",
        f"{NAV}{STORY.replace('<p>', '<div class=page-widget><p>').replace('</p>', '</p></div>')}",
        f"{NAV}<div class='with-sidebar'>{STORY}<div class='comments'><p>Well said!</p></div></div>",
        f"{NAV}<div class='entry-header'>{STORY.replace('</h1>', '</h1></div><div>')}</div>",
        f"{NAV}<p class='notice'>Closed today.{STORY}",
        f"{NAV}<ul><li class='share'>Share this<li class='menu'>More</ul>{STORY}",
    ],
)
def test_names_of_wrappers_do_not_hide_the_text(page, weights):
    assert main_text(page, weights) == STORY_TEXT


def test_letters_that_grow_in_lower_case_do_not_move_the_text(weights):
    grown = "\u0130" * 40
    assert main_text(f"<head><title>{grown}</title></head>{NAV}{STORY}", weights) == STORY_TEXT
    assert main_text(f"<nav>{grown}</nav><SCRIPT>var a = '<p>';</Script>{STORY}", weights) == STORY_TEXT


def test_toxicity_ranks_held_out_texts(spark):
    # Mild insults stand in for toxic text here.
    texts = [f"{'you idiot clown ' if i % 4 == 0 else 'a kind note '}number {i} {PROSE[i : i + 200]}" for i in range(400)]
    docs = table(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = fit_toxicity(docs, docs.where("doc_id % 5 > 0"))
    scored = model.score(docs.where("doc_id % 5 = 0").select("doc_id", "text", "toxic")).collect()
    assert all((row.score >= 0.5) == (row.toxic == 1) for row in scored)
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.where("toxic = 0").count() == 300
    assert fit_toxicity(docs, docs.where("toxic = 0")).score(table(spark, ODD).select("doc_id", "text")).count() == len(ODD)


def test_few_or_no_toxic_labels_neither_drop_nor_pass_everything(spark):
    # Mild insults stand in for toxic text here.
    texts = [f"{'you idiot clown ' * 9 if i % 20 == 0 else 'a kind note '}number {i} {PROSE[i : i + 200]}" for i in range(200)]
    docs = table(spark, texts).withColumn("toxic", (F.col("doc_id") % 20 == 0).cast("int"))
    for labels in (docs.limit(0), docs.where("toxic = 1"), docs.where("toxic = 0")):
        assert without_toxic(docs, fit_toxicity(docs, labels)).count() == 200
    # Four toxic texts are too few to calibrate, but enough to learn from.
    kept = without_toxic(docs, fit_toxicity(docs, docs.where("toxic = 0 or doc_id < 80")))
    assert kept.where("toxic = 0").count() == kept.count() == 190


def test_each_label_has_texts_to_calibrate():
    assert [calibrating_fifth(sizes) for sizes in ([4, 3, 5, 2, 6], [0, 0, 2, 3, 0], [0, 9, 0, 0, 0], [1, 1, 1, 1, 0])] == [0, 2, None, None]


def test_packed_corpus_holds_the_tokens(spark, vocabulary):
    rows = corpus_pipeline.pack(spark, table(spark, ODD), "").collect()
    text = b"".join(bytes(row.ids) for row in sorted(rows, key=lambda row: row.piece) if row.doc_id == 5)
    assert text == encoder(vocabulary).ids(PROSE) + (1).to_bytes(4, "little")


WEIGHTS = {"word": 1.0, "linked word": 0.1, "tag": -2.0, "list or link tag": -3.0}
LONG_TALE = "<div id='c'><h1>Title</h1>" + "".join(f"<p>{'words of a story that go on and ' * 3}{i}.</p>" for i in range(3))


@pytest.mark.parametrize("count", [1, 40, 400])
def test_readers_comments_are_left_out_however_long(count):
    comments = "".join(f"<div class='comment'><b>reader{i}</b><p>I liked this story very much, thank you {i}</p></div>" for i in range(count))
    text = main_text(f"<body>{LONG_TALE}</div><div class='comments'>{comments}</div></body>", WEIGHTS)
    assert text.startswith("Title\n\nwords") and text.endswith("on and 2.") and "reader" not in text
    # A wrapper that only says whether there are comments is not one.
    assert main_text(f"<body><div class='post has-comments'>{LONG_TALE}</div></div></body>", WEIGHTS) == text


def test_short_items_and_formulas_of_the_text_are_kept():
    table = "<table>" + "".join(f"<tr><td>k{i}</td><td>{i}</td></tr>" for i in range(40)) + "</table>"
    text = main_text(f"<body><nav>Home</nav>{LONG_TALE.replace('<h1>', '<p>So.</p><h1>')}{table}</div><footer>Imprint</footer></body>", WEIGHTS)
    assert text.startswith("So.\n\nTitle") and text.endswith("k39\n\n39")
    assert main_text("<body><p>The value of <math><mi>x</mi><mo>=</mo><mn>42</mn></math> is known to all of us here</p></body>", WEIGHTS).startswith("The value of x=42 is")


def test_one_label_only_and_columns_of_the_caller(spark):
    docs = table(spark, [PROSE, None, ""]).withColumn("raw", F.lit(7.0))
    labels = spark.createDataFrame([(0, 1), (1, 1)], "doc_id bigint, toxic int")
    scored = fit_toxicity(docs, labels).score(docs).collect()
    assert len(scored) == 3 and {row.raw for row in scored} == {7.0} and all(0 <= row.score <= 1 for row in scored)


def test_a_whole_private_key_is_found_and_known_texts_stay_known(spark, tmp_path):
    # A made-up key: the letters mean nothing.
    key = "-----BEGIN RSA PRIVATE KEY-----\n" + "\n".join(["QUJD" * 16] * 20) + "\n-----END RSA PRIVATE KEY-----"
    docs = table(spark, [f"before {key} after - and more", "-----BEGIN PRIVATE KEY----- cut off", None])
    ledger = str(tmp_path / "ledger")
    for _ in range(2):
        found = {row.doc_id: [(span.kind, span.start, span.stop) for span in row.spans if span.kind == "private"] for row in scan_versions(docs, ledger).collect()}
        assert found == {0: [("private", 7, 7 + len(key))], 1: [("private", 0, 27)], 2: []}
    assert spark.read.parquet(f"{ledger}/scans").count() == 3


def test_related_licenses_are_told_apart(spark):
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = [commons.format(""), commons.format("-NonCommercial"), commons.format("-NoDerivatives"), "See here. " + gnu.format(""), gnu.format("Affero ")]
    rows = sorted(detect_licenses(table(spark, texts)).collect(), key=lambda row: row.doc_id)
    assert [row.labels for row in rows] == ["cc-by", "cc-by-nc", "cc-by-nd", "gpl,gpl-text", "agpl-text,gpl"]
    assert [(span.start, span.stop) for span in rows[3].spans if span.label == "gpl-text"] == [(2, 2 + len(gnu.format("").replace("/", " ").split()))]
    assert detect_licenses(table(spark, [])).count() == 0


def test_short_word_memory_gives_the_same_ids():
    path = vocabulary_path("word_bpe_49k.json")
    # Invented words, each of which returns after the memory has begun anew several times.
    texts = [" ".join(f"Wort{i % 400}, ähnlich{i * 7 % 300}" for i in range(start, start + 90)) for start in range(0, 900, 45)]
    short, usual = TextEncoder(path, remembered_words=20), TextEncoder(path)
    assert [short.ids(text) for text in texts] == [usual.ids(text) for text in texts]
