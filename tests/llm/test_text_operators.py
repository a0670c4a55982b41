"""Text operators against plain Python and the public tokenizer libraries.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from barsmith.llm import (
    byte_bpe,
    decontaminate,
    language_id,
    language_model,
    line_templates,
    main_text,
    near_duplicates,
    quality,
    token_counts,
    warc,
)

ODD = [None, "", " \n\t ", "one", "ÄÖ ß 😀 ▁x  y ", "a b c a b c a b c\na b c\n\na b c", " x\x85y \x1fz"]


def words(text: str | None) -> list[str]:
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120).split()
    near = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in (10, 50, 90)]
    texts = [*ODD, " ".join(base), " ".join(base), *near, prose(2, 4000), *(prose(i, 60) for i in range(3, 30))]
    rows = [(i, t, "en" if i % 3 else None, "web", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, word string")


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def shingles(text: str | None) -> set:
    found = [w.lower() for w in words(text)]
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicate_groups_equal_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and either and 100 * both >= 75 * either:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in sets.items()}


def test_one_row_of_repeated_ids_stays(spark):
    rows = [(1, prose(1, 80)), (1, prose(1, 80)), (None, prose(1, 80)), (None, None), (2, "")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["text"] or "" for r in kept.collect()) == ["", "", prose(1, 80)]


def test_quality_counts(docs, texts):
    for row in quality.measured(docs).collect():
        text = texts[row["doc_id"]] or ""
        own = words(text)
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {
            i + k for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for k in range(3)
        }
        lines = [x for x in text.split("\n") if words(x)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(own), sum(map(len, own)), len(repeated), len(lines) - len(set(lines))
        )


def test_quality_drops_what_is_unusual_for_its_group(spark):
    usual = [(i, prose(i, 100), "en", "a") for i in range(60)]
    # Made-up junk: shouted words and symbols.
    junk = [(90, prose(90, 100).upper(), "en", "a"), (91, prose(91, 100).replace(" ", " ### "), "en", "a")]
    table = spark.createDataFrame(usual + junk, "doc_id long, text string, lang string, source string")
    kept = quality.good_documents(table)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))
    assert quality.good_documents(table.limit(0)).count() == 0


def test_boilerplate_lines_go_and_copies_stay_whole(spark):
    passage = prose(99, 60)
    rows = [(i, f"{prose(i, 20)}\n{passage}\nPage {i} of 9\n{prose(i + 50, 20)}") for i in range(6)]
    copies = [(i, f"{prose(7, 20)}\n{prose(8, 20)}") for i in range(10, 16)]
    table = spark.createDataFrame(rows + copies + [(20, None), (21, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_templates.without_recurring_lines(table).collect()}
    assert sum(passage in (found[i]["text"]) for i in range(6)) == 1
    assert all(found[i]["n_recurring"] == 2 for i in range(6))
    assert all(found[i]["text"] == text for i, text in copies)
    assert found[20]["text"] is None and found[21]["text"] == ""


def test_every_line_of_a_shared_passage_goes(spark):
    passage = [prose(90 + i, n) for i, n in enumerate((40, 60, 70, 45))]
    for top in (True, False):
        rows = []
        for i in range(12):
            own = [prose(1000 + 10 * i + k, 10 + 5 * k) for k in range(7)]
            rows.append((i, "\n".join([*passage, *own] if top else [*own[:3], *passage, *own[3:]])))
        table = spark.createDataFrame(rows, "doc_id long, text string")
        found = line_templates.without_recurring_lines(table).collect()
        assert [sum(line in r["text"] for r in found) for line in passage] == [1, 1, 1, 1]
        assert sorted(r["n_dropped"] for r in found) == [0] + [4] * 11


def test_a_line_goes_from_the_second_document_unless_it_recurs_by_chance(spark):
    long, edited = prose(70, 55), prose(71, 55)
    licence, short = "Free to use under licence 4.", "And then."
    extra = [[long, edited, licence, short], [long, edited.rsplit(" ", 1)[0] + " else", licence, short], []]
    rows = [(i, "\n".join([prose(500 + i, 80), *own, prose(600 + i, 80)])) for i, own in enumerate(extra)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_templates.without_recurring_lines(table).collect()}
    assert found[0]["text"] == rows[0][1] and found[2]["text"] == rows[2][1]
    assert found[1]["text"] == "\n".join([prose(501, 80), short, prose(601, 80)])


def test_templates_on_too_few_lines_are_not_compared(spark):
    lines = [(1, 0, 7, 4), (2, 0, 7, 4), (3, 0, 7, 4)]
    lines += [(i, 1, 8, 4) for i in range(1, 5)] + [(5, 0, 9, 2), (4, 2, 9, 2)] + [(6, i, 10, 2) for i in range(3)]
    keys = spark.createDataFrame(lines, "place long, at int, key long, least int")
    found = line_templates.shared_keys(keys).collect()
    assert {(r["key"], r["first"]) for r in found} == {(8, 1), (9, 4)}


def test_language_model_scores(docs, texts):
    held = {i for i in texts if i % 5 == 0}
    counts = Counter(w.lower().encode() for i, t in texts.items() if i not in held for w in words(t))
    counts[None] = len(texts) - len(held)
    size = sum(counts.values())
    for row in language_model.score_texts(docs.selectExpr("*", "doc_id % 5 = 0 AS held_out"), ["doc_id"]).collect():
        own = [*(w.lower().encode() for w in words(texts[row["doc_id"]])), None]
        base = sum(np.log10((counts[w] + 1) / (size + len(counts) + 1)) for w in own)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert row["score"] < 0


def test_language_model_learns_from_long_texts(spark):
    pick = random.Random(3)
    rows = [
        (i, " ".join(f"{topic}{pick.randrange(50)}" for topic in "abcdef" for _ in range(400)), i == 0)
        for i in range(12)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    for row in language_model.score_texts(table, ["doc_id"]).collect():
        assert row["score"] > 0.72 * row["base_score"]


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(0)
    start, moves, emits = (rng.dirichlet(np.ones(n), m) for n, m in ((8, 1), (8, 8), (5, 8)))
    model = language_model.Hmm(start[0], moves, emits.T)
    ids = np.array([3, 1, 4], "<i4")
    total = sum(
        start[0][a] * emits[a][3] * moves[a][b] * emits[b][1] * moves[b][c] * emits[c][4]
        for a in range(8) for b in range(8) for c in range(8)
    )
    assert model.log10([ids, ids[:1]])[0] == pytest.approx(np.log10(total))


def test_token_counts_equal_the_library(docs, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = open(path, "rb").read()
    for row in token_counts.count_tokens(docs, "doc_id", "text", model).collect():
        assert row["n_tokens"] == len(library.encode(texts[row["doc_id"]] or ""))


def test_byte_bpe_equals_the_library_and_decodes(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    file = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(file), special_tokens={}
    )
    for row in byte_bpe.encode_texts(docs, "text", file, ["doc_id"]).collect():
        text = texts[row["doc_id"]] or ""
        assert (row["ids"], row["decoded"]) == (library.encode_ordinary(text), text)


def test_items_are_found_despite_small_edits(spark):
    item = prose(5, 30)
    edited = item.replace(" ", ", ").upper()[:-1]
    rows = [(1, f"before {edited} after"), (2, prose(6, 200)), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "?")], "item_id long, text string")
    kept = decontaminate.without_leaks(docs, items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]
    assert decontaminate.without_leaks(docs, items.limit(0)).count() == 4


def test_languages_of_unseen_texts(spark):
    own = {"en": "the and of to in is that", "de": "der die und das ist nicht ein", "fr": "le la et les des est une"}
    pick = random.Random(3)
    rows = [(" ".join(pick.choices(v.split(), k=30)), k) for k, v in own.items() for _ in range(40)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    new = [(" ".join(pick.choices(v.split(), k=30)), k) for k, v in own.items() for _ in range(10)]
    asked = spark.createDataFrame([*new, (None, "und"), ("12 !", "und")], "text string, lang string")
    assert all(r["lang"] == r["lang_pred"] for r in language_id.identify(asked, model, ["lang"]).collect())


def test_a_language_of_few_repeated_texts_is_learned(spark):
    own = {"en": "the and of to in is that", "de": "der die und das ist nicht ein", "fr": "le la et les des est une"}
    for seed in range(3):
        pick = random.Random(seed)
        few = [" ".join(pick.choices(own["fr"].split(), k=30)) for _ in range(5)]
        rows = [(" ".join(pick.choices(own[k].split(), k=30)), k) for k in ("en", "de") for _ in range(1000)]
        rows += [(pick.choice(few), "fr") for _ in range(1000)]
        model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"), 100)
        asked = spark.createDataFrame([(" ".join(own["fr"].split() * 3),)], "text string")
        assert language_id.identify(asked, model, []).first()["lang_pred"] == "fr"


def test_short_items_match_whole_words_only():
    search = decontaminate.ItemSearch([(1, "art"), (2, "Modern art!")])
    assert search.find("A party started") == []
    assert search.find("Art") == [(1, 0, 0)]
    assert search.find("fine art, here") == [(1, 0, 5)]
    assert sorted(search.find("of modern art")) == [(1, 0, 10), (2, 0, 3)]


def test_a_source_of_junk_does_not_excuse_itself(spark):
    usual = [(i, prose(i, 80), "en", "web") for i in range(400)]
    junk = [(1000 + i, prose(i, 80).replace(" ", " $# "), "en", "junk") for i in range(20)]
    table = spark.createDataFrame([*usual, *junk], "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality.good_documents(table).collect()}
    assert kept == set(range(400))


def test_archives_return_every_page(spark, tmp_path):
    pages = [(1, "u", "<p>a</p>"), (2, "v", "<p>a</p>"), (3, None, None), (4, "w x", ""), (5, "z", "ä")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(table, str(tmp_path / "archive"))
    found = {r["page_id"]: r for r in warc.read_records(index, str(tmp_path / "archive")).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)
    }
    assert found[5]["payload"] == "ä" and found[5]["payload_bytes"] == len("ä".encode())
    assert len(found[1]["payload_digest"]) == len(hashlib.sha1().digest()) * 8 // 5


def test_main_text_leaves_out_what_frames_it():
    page = (
        "<html><body><nav><a>Home</a></nav><article><h1>Title</h1><p>Long  text &amp; more of it.</p>"
        "<script>x()</script></article><footer><p>Imprint</p></footer></body></html>"
    )
    assert main_text.PageModel([page]).main_text(page) == "Title\n\nLong text & more of it."


def test_text_directly_in_the_body_is_main_text():
    model = main_text.PageModel([])
    text = "This text stands directly in the body and tells its story in whole sentences. " * 2
    menu = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li></ul></nav>"
    for page in (text, f"<body>{text}</body>", f"<html><body>{menu}{text}<footer>Imprint</footer></body></html>"):
        assert model.main_text(page) == text.strip()
    assert model.main_text(f"<body>{menu}</body>") == ""


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rows = [(i, prose(i, 80), "en", "web", 1) for i in range(30)] + [(40, prose(3, 80), "en", "web", 1), (41, None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(5, 30))], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r["doc_id"] % 37 for r in found}) == [i for i in range(30) if i != 5]
    assert len(found) == 29
