"""Line cleaning, source audits and vector codes against plain versions, on rows made up for these tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.llm import vector_codes as V
from fleetspark.llm.line_cleaning import clean_lines
from fleetspark.llm.source_audit import TERMS_PER_BLOCK, source_divergence

PROSE = "\n".join(" ".join(f"word{i}of{j}" for j in range(14)) + "." for i in range(12))
MENU = "\n".join(f"Home | News{i} | Sport{i} | Contact{i}" for i in range(30))
SHOUT = "\n".join(f"BUY{i}!! IT{i}!! NOW{i}!! CHEAP{i}!! AND GOOD{i}!!" for i in range(30))


def documents(spark, rows):
    schema = "doc_id bigint, text string, lang string, source string, id string, total string, term string, kept string, rank string"
    return spark.createDataFrame([(*row, "own", "own", "own", "own", "own") for row in rows], schema)


def measures(text):
    """Counts of one text, by the definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + step for i, window in enumerate(windows) if often[window] > 1 for step in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_their_definitions(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", " \n\t\n", "a", "a b", "a b c", "a a a a a", "é ß 中文 x\x1cy\x85z", "x" * 70_000, PROSE, PROSE, PROSE * 60, MENU, SHOUT]
    texts += ["".join(rng.choice(list("ab  \n|é#"), 300)) for _ in range(40)]
    found = clean_lines(documents(spark, [(i, text, "en", "a") for i, text in enumerate(texts)])).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {row.doc_id: tuple(row[name] for name in names) for row in found} == {i: measures(text) for i, text in enumerate(texts)}


def test_lines_that_are_no_prose_are_removed(spark):
    notice = "We use cookies to make this site better."
    texts = [f"{notice}\n{PROSE}\n\nHome | News\nHome page", MENU, SHOUT, f"{PROSE}\n{MENU}\n{SHOUT}", PROSE[:-1], None, "Too short."]
    found = {row.doc_id: row for row in clean_lines(documents(spark, [(i, text, "en", "a") for i, text in enumerate(texts)])).collect()}
    assert [found[i].kept for i in range(len(texts))] == [True, False, False, False, True, False, False]
    assert found[0].text == PROSE + "\n" and found[0].lost_words == 8 + 3 + 2
    assert not clean_lines(documents(spark, [])).collect()


def divergence(rows, top):
    """The audit by its definition, in Python's own whole numbers."""
    lower = {i: i + 32 for i in range(65, 91)}
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))) for _, text, lang, source in rows]
    result = []
    for lang in {doc[0] for doc in docs}:
        held = Counter(term for name, _, terms in docs if name == lang for term in set(terms))
        kept = {term for term, count in held.items() if count >= 3}
        counts, everywhere = defaultdict(Counter), Counter()
        for name, source, terms in docs:
            if name == lang:
                counts[source].update(term for term in terms if term in kept)
                everywhere.update(term for term in terms if term in kept)

        def share(of, term, size=len(kept)):
            return 1 + 10**9 * (of[term] + 1) // (sum(of.values()) + size)

        for source, own in counts.items():
            values = [(-sum((share(own, t) - share(other, t)) ** 2 // share(other, t) for t in kept), name) for name, other in counts.items() if name != source]
            result += [(lang, source, "pair", name, -value, i + 1) for i, (value, name) in enumerate(sorted(values, key=lambda x: (x[0], x[1].encode())))]
            above = [t for t in own if share(own, t) > share(everywhere, t)]
            values = [(-((share(own, t) - share(everywhere, t)) ** 2 // share(everywhere, t)), t) for t in above]
            result += [(lang, source, "term", t, -v, i + 1) for i, (v, t) in enumerate(sorted(values, key=lambda x: (x[0], x[1].encode()))[:top])]
    return sorted(result)


@pytest.mark.parametrize("block", [TERMS_PER_BLOCK, 7])
def test_divergence_equals_its_definition(spark, monkeypatch, block):
    monkeypatch.setattr("fleetspark.llm.source_audit.TERMS_PER_BLOCK", block)
    rng = np.random.default_rng(8)
    vocabulary = [f"{a}{b}" for a in ("An", "be", "Çé", "中", "do") for b in "abcdefgh"] + ["rare", "X"]
    rows = [(i, " ".join(rng.choice(vocabulary[i % 9 :], rng.integers(1, 60))), f"l{i % 2}", f"s{i % 5}") for i in range(80)]
    rows += [(100, None, "l1", "no text"), (101, "", None, None), (102, "once only", "l3", "a"), (103, "", "l3", "b"), (104, "an-be,do", "l0", None), rows[0], rows[0]]
    rows += [(105, "word " * 3000, "l0", "s1")]
    found = source_divergence(documents(spark, rows), top_terms=10).collect()
    assert sorted(map(tuple, found)) == divergence(rows, 10)
    assert source_divergence(documents(spark, [])).count() == 0


def coded(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by trying every entry, in Python's own whole numbers."""
    numbers = np.array([[int(np.floor(1024 * x)) for x in vector] for vector in vectors], dtype=object)
    pieces = np.split(numbers, parts, axis=1)
    books = [piece[:entries].copy() for piece in pieces]
    for step in range(rounds + 1):
        away = [((piece[:, None, :] - book[None]) ** 2).sum(axis=2) for piece, book in zip(pieces, books, strict=True)]
        codes = np.column_stack([distance.argmin(axis=1) for distance in away])
        for part, book in enumerate(books if step < rounds else []):
            for entry in set(codes[:, part]):
                mine = pieces[part][codes[:, part] == entry]
                book[entry] = mine.sum(axis=0) // len(mine)
    return codes.tolist(), sum(distance.min(axis=1) for distance in away).tolist(), books


@pytest.mark.parametrize("scale", [1.0, 3e5])
def test_codes_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(V, "LEAF_POINTS", 8)
    monkeypatch.setattr(V, "ROWS_PER_BLOCK", 150)
    rng = np.random.default_rng(4)
    data = (rng.integers(-3, 4, (500, 10)) / 8 * scale).tolist()
    data[40:200] = [data[40]] * 160
    rows = [(i, vector, i % 3 if i % 7 else None, "own") for i, vector in enumerate(data)]
    odd = [(9001, None, 1, "own"), (9002, [1.0, None], 1, "own"), (9003, [float("nan")] * 10, 1, "own"), (9004, [float("-inf")] * 10, 1, "own"), (None, data[0], 1, "own")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, code string")
    found, books = V.compress_vectors(table, tag=F.col("label"), parts=4, entries=32)
    codes, errors, wanted = coded([vector + [0.0, 0.0] for vector in data], 4, 32, 4)
    assert all((mine == theirs).all() for mine, theirs in zip(books, wanted, strict=True))
    assert sorted((row.vec_id, row.code, row.error, row.tag) for row in found.collect()) == [
        (i, codes[i], errors[i], None if rows[i][2] is None else str(rows[i][2])) for i in range(500)
    ]


def test_few_and_huge_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, []), (3, [1e300, -1e300]), (3, [1e300, -1e300])], "vec_id bigint, embedding array<double>")
    found, books = V.compress_vectors(table, entries=1, rounds=1)
    assert sorted(row.vec_id for row in found.collect()) == [1, 2, 3, 3] and max(row.error for row in found.collect()) == 2**63 - 1
    none, books = V.compress_vectors(table.limit(0))
    assert none.count() == 0 and all(len(book) == 0 for book in books)
