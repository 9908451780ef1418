"""The corpus operators on small rows that the tests build, odd ones included.

All texts, pages and benchmark questions here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from marketframe.llm import (decontamination, fuzzy_lines, language, line_rules, main_text, mixing, near_duplicates, token_store,
                              toxicity, warc)
from marketframe.llm.groups import connected_groups

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copies string, rank int"
ENGLISH = "the cat sat on the mat while rain fell over old houses and people walked home through quiet streets after work".split()
GERMAN = "der hund lief schnell über die straße und suchte einen großen knochen unter dem alten baum vor unserem haus".split()


def text(words, n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in all columns, empty and long texts, repeated rows and ids, and columns that operators use themselves."""
    long = text(ENGLISH, 30_000, 1)
    rows = [(1, text(ENGLISH, 80, 2), "en", "a", 5, "x", 1), (1, text(ENGLISH, 80, 2), "en", "a", 5, "x", 1),
            (1, text(GERMAN, 90, 3), "de", "b", 5, None, 2), (2, None, None, None, None, None, None), (3, "", "en", None, 0, "", 0),
            (None, text(GERMAN, 70, 4), "de", "b", None, None, None), (4, long, "en", "c", 1, None, 1), (5, "...\n\n\t 123", "de", "a", 1, None, 1)]
    return spark.createDataFrame(rows, DOCS)


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd_docs):
    bench = spark.createDataFrame([(None, None), (1, ""), (2, text(GERMAN, 90, 3))], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, None)], "doc_id long, toxic int")
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert mixing.mix_sources(docs).count() == n
        assert line_rules.clean_lines(docs).count() == n
        assert language.identify_languages(docs).count() == n
        assert toxicity.assess(docs, labels).count() == n
        assert near_duplicates.near_duplicates(docs).count() == n
        assert {r.item_id for r in decontamination.find_leaks(docs, bench).collect()} == ({2} if n else set())
        assert fuzzy_lines.without_repeated_lines(docs).columns == docs.columns
        for name, stage in corpus_pipeline.STAGES[1:2] + corpus_pipeline.STAGES[3:4]:
            assert stage(spark, docs, "").columns == docs.columns, name


def test_mix_reaches_capped_targets(spark):
    rows = [(i, "w " * (1 + i % 7), s) for s, k in (("a", 900), ("b", 300), (None, 30)) for i in range(k)]
    out = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    by = out.assign(taken=out["size"] * out.copies).groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    total, null, b = by["size"].sum(), by.loc[by.index.isna()].iloc[0], by.loc["b"]
    assert null.target == 3 * null["size"] and b.target == pytest.approx(min(3 * b["size"], (total - null.target) * 2 / 3))
    assert by.target.sum() == pytest.approx(total)
    assert (abs(by.taken - by.target) <= 0.05 * by.target + 7).all() and out.copies.max() <= 3


@given(st.lists(st.sampled_from("abc"), max_size=30))
def test_repeated_words_match_brute_force(words):
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if Counter(runs)[run] > 1 for k in range(3)}
    assert line_rules.repeated_words(words) == len(inside)


def test_line_rules():
    assert line_rules.line_fault("Home | News | Sport | Weather | Contact") is not None
    assert line_rules.line_fault("All rights reserved.") == "boilerplate"
    assert line_rules.line_fault("IT!! IS!! ALL!! HERE!!") == "punctuation"
    assert line_rules.line_fault("The committee met on Tuesday, and it agreed.") is None


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("ab' .,\n\té×　!|<>1"), st.characters(exclude_categories=["Cs"]))), min_size=1, max_size=4))
def test_cached_encoding_equals_plain_encoding(texts):
    encoder = token_store._encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*texts, "<|endoftext|> it's  odd.\n\n", ""]
    ids, at = encoder.encode(pa.array(texts), 0)
    for i, t in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == [*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 0]


@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=60), min_size=1, max_size=5))
def test_grammar_round_trip_and_random_access(documents):
    ids, ends = np.concatenate(documents), np.concatenate([[0], np.cumsum([len(d) for d in documents])])
    symbols, rules, at = token_store.re_pair(ids, ends, 4, min_count=2)
    for i, document in enumerate(documents):
        assert token_store.expand(symbols[at[i]:at[i + 1]], rules, 4).tolist() == document
    row = {"symbols": symbols.astype(np.uint32).tobytes(), "symbol_bytes": 4, "rules": rules.tobytes(), "first_rule": 4,
           "rule_lengths": token_store.rule_lengths(rules, 4).tobytes()}
    start, end = len(ids) // 3, len(ids) - len(ids) // 4
    assert token_store.read_ids(row, start, end).tolist() == ids[start:end].tolist()


def test_stored_tokens_keep_order_and_checksums(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = token_store.tokenize_documents(odd_docs, path).toPandas().sort_values("start")
    assert out.start.tolist() == [0, *out.n_tokens.cumsum()[:-1]] and out.doc_id.dropna().is_monotonic_increasing
    empty = zlib.crc32(np.zeros(1, "<u4").tobytes())
    assert out[out.doc_id == 3].ids_crc32.tolist() == [empty] and out[out.doc_id == 2].ids_crc32.tolist() == [empty]


def test_language_and_rejection(spark):
    train = spark.createDataFrame([(text(w, 200, i), lang) for i in range(20) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"))], "text string, lang string")
    probe = spark.createDataFrame([(1, text(ENGLISH, 40, 99)), (2, text(GERMAN, 40, 98)), (3, "qzxv kkjq wxyz pqqz vvxj zzkq " * 9), (4, "12 !"), (5, None)],
                                  "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.rejected) for r in language.identify(probe, language.train(train)).collect()}
    assert got[1] == ("en", False) and got[2] == ("de", False) and got[3][1] and got[4] == got[5] == ("und", True)


def test_texts_in_thousands_of_letters_are_recognised_however_many_there_are(spark):
    rng = np.random.default_rng(3)
    shares = 1 / (np.arange(3000) + 10)
    drawn = 0x4E00 + rng.choice(3000, 2_400_000, p=shares / shares.sum())
    texts = ["".join(map(chr, part)) for part in np.split(drawn, 1200)]
    docs = spark.createDataFrame([(i, t, "zh") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    learned = docs.filter("doc_id % 5 > 0")
    models = language.train(learned)
    assert models.sizes[-1] == language.count_grams(learned).count() > 400_000
    assert language.identify(docs, models).filter("rejected").count() == 0


def test_kneser_ney_probabilities_sum_to_one(spark):
    learned = text(ENGLISH, 300, 5)
    codes, _ = language.letters(pa.array([learned]))
    found = np.unique(language.grams(codes)[1:])
    models = language.train(spark.createDataFrame([(learned, "en")], "text string, lang string"))
    context = found[len(found) // 2] >> np.uint64(16) << np.uint64(16)
    seen = np.unique(codes)
    inside = np.exp(models.log_probability(context | seen)).sum()
    assert 0.9 < inside <= 1.001


def test_positive_unlabelled_learning_finds_held_out_toxic_texts(spark):
    rows = [(i, text(ENGLISH, 60, i) + (" you wretched snollygoster" if i % 5 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600) if i % 2 == 0], "doc_id long, toxic int")
    out = toxicity.assess(spark.createDataFrame(rows, "doc_id long, text string"), labels).toPandas()
    held = out[out.held_out]
    assert ((held.doc_id % 5 == 0) == (held.predicted == 1)).mean() > 0.97


def test_dart_signatures_estimate_weighted_similarity():
    a, b = np.arange(1, 41, dtype=np.uint64), np.arange(11, 51, dtype=np.uint64)
    wa, wb = np.where(a < 20, 0.5, 2.0), np.where(b < 20, 1.5, 2.0)
    x, y = dict(zip(a.tolist(), wa)), dict(zip(b.tolist(), wb))
    true = sum(min(x.get(k, 0), y.get(k, 0)) for k in x | y) / sum(max(x.get(k, 0), y.get(k, 0)) for k in x | y)
    s = near_duplicates.dart_signatures(np.concatenate([a, b]), np.concatenate([wa, wb]), np.array([0, 40, 80]), k=4096)
    assert abs((s[0] == s[1]).mean() - true) < 0.04


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = [f"w{i}" for i in range(300)]
    copies = [(i, " ".join([*base[:3 * i], f"new{i}", *base[3 * i + 1:]])) for i in range(1, 80)]
    docs = spark.createDataFrame([(0, " ".join(base)), *copies, (100, text(ENGLISH, 200, 7)), (101, text(GERMAN, 200, 8))], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert {classes[i] for i in range(80)} == {0} and classes[100] == 100 and classes[101] == 101
    assert sorted(r.doc_id for r in near_duplicates.without_near_duplicates(docs).collect()) == [0, 100, 101]


@pytest.fixture(scope="module")
def half_alike(spark):
    """300 pairs of near copies; texts of different pairs share a form of 150 words."""
    docs = []
    for pair in range(300):
        own = [f"own{pair}.{i}" for i in range(30)]
        edited = [f"new{pair}.{i}" if i in (5, 14, 23) else word for i, word in enumerate(own)]
        docs += [(2 * pair + i, " ".join([f"form{i}" for i in range(150)] + end)) for i, end in enumerate((own, edited))]
    return spark.createDataFrame(docs, "doc_id long, text string")


def test_copies_are_found_in_large_buckets_of_texts_that_are_half_alike(half_alike):
    found = near_duplicates.near_duplicates(half_alike).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(600)}


def test_the_pipeline_keeps_one_text_of_each_pair_in_large_buckets(spark, half_alike):
    kept = corpus_pipeline.STAGES[1][1](spark, half_alike, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 600, 2))


def test_only_links_leave_the_comparison_of_large_buckets(spark, monkeypatch):
    form = [f"form{i}" for i in range(650)]  # long texts just below the limit, but for one pair
    docs = [(n, " ".join(form + [f"own{n}.{i}" for i in range(90)])) for n in range(200)]
    docs.append((200, docs[7][1] + " and more"))
    links, compared = [], near_duplicates.pairs_across_groups

    def counted(*args, **options):
        links.append(compared(*args, **options))
        return links[0]

    monkeypatch.setattr(near_duplicates, "pairs_across_groups", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {**{n: n for n in range(200)}, 200: 7}
    assert links[0].count() <= 16  # the one pair, once for every bucket at most


def test_block_similarities_match_those_of_single_pairs():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(-900, 900, n, dtype=np.int32))[:100] for n in (1, 30, 90, 150, 400, 2000)]
    want = [[near_duplicates.similarity(a, b, 100) for b in sets] for a in sets[:4]]
    assert np.allclose(near_duplicates.similarities(sets[:4], sets, 100), want)


def test_long_texts_near_the_limit_are_judged_on_all_their_weighted_runs(spark):
    def runs(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    rng, docs, expected = random.Random(5), [], {}
    for pair in range(40):
        line = [f"l{pair}.{i}" for i in range(20)]
        base = [f"p{pair}.{i}" for i in range(1500)] + line * rng.randrange(1, 30)  # a repeated line counts as often as it stands
        edits = set(rng.sample(range(1500), round((len(base) / 1500) * rng.uniform(30, 38))))
        copy = [f"new{pair}.{i}" if i in edits else word for i, word in enumerate(base)] + line * rng.randrange(2)
        docs += [(2 * pair, " ".join(base)), (2 * pair + 1, " ".join(copy))]
        a, b = runs(base), runs(copy)
        expected[2 * pair + 1] = 2 * pair if (a & b).total() / (a | b).total() >= 0.8 else 2 * pair + 1
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found if r.doc_id % 2} == expected
    assert 5 < sum(k == v for k, v in expected.items()) < 35


def test_whole_sets_are_the_same_however_many_texts_are_wanted(spark):
    docs = spark.createDataFrame([(i, text(ENGLISH, 50, i % 6)) for i in range(12)], "doc_id long, text string")
    wanted = docs.filter("doc_id < 3").select(near_duplicates.text_key().alias("text_key"))
    sent, joined = ({r.text_key: r.numbers for r in near_duplicates.whole_sets(docs, wanted, max_sent=n).collect()} for n in (3, 0))
    assert sent == joined and len(sent) == 3


def test_connected_groups_match_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 340)]
    root = {n: n for link in links for n in link}
    for _ in range(50):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: got.get(n, n) for n in root} == root


def test_reparameterised_question_is_found_only_with_consistent_slots(spark):
    item = "A train leaves the station at {0} km per hour and after {1} hours it has gone past the river, so {0} km each hour is how far?"
    filler = text(ENGLISH, 50, 9)
    docs = spark.createDataFrame([(1, f"{filler}. {item.format(70, 3)} {filler}"), (2, filler),
                                  (3, f"{filler}. " + item.replace("so {0}", "so 99").format(70, 3))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, item.format(50, 4))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.n_changed) for r in found] == [(1, 7, 2)]


@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("aB1٣ _.,—é\n"), st.characters(exclude_categories=["Cs"]))), min_size=1, max_size=5))
def test_line_hashes_match_brute_force(texts):
    texts = [*texts, text(ENGLISH, 700, 3), "12.5 apples_and 1000 PEARS"]
    for t in texts:
        plain = [re.sub(r"[\W_]+", " ", re.sub(r"\d+", "0", line)).strip() for line in t.lower().split("\n")]
        assert [line.decode() for line in fuzzy_lines.normal_lines(t)] == plain
    lines = [line.decode() for t in texts for line in fuzzy_lines.normal_lines(t)]
    for line, simhash in zip(lines, fuzzy_lines.simhashes(pa.array(lines))):
        bits = [np.unpackbits(np.array([xxhash.xxh3_64_intdigest(w)], np.uint64).view(np.uint8)) for w in line.split(" ") if w]
        want = np.packbits(2 * np.sum(bits, axis=0) > len(bits)) if bits else np.zeros(8, np.uint8)
        assert simhash == want.view(np.uint64)[0]


@given(st.text(alphabet="abcé0 ", min_size=1, max_size=60), st.lists(st.tuples(st.integers(0, 59), st.sampled_from(["", "x", "ab"])), max_size=6))
def test_bounds_never_exceed_the_edits(line, edits):
    changed = line
    for at, new in edits:  # two edits at most each
        changed = changed[:at] + new + changed[at + 1:]
    a, b = fuzzy_lines.letter_counts(pa.array([line, changed])).astype(int)
    assert max(np.maximum(a - b, 0).sum(), np.maximum(b - a, 0).sum()) <= 2 * len(edits)
    assert fuzzy_lines.surplus_runs(line, changed) <= 5 * 2 * len(edits)
    assert fuzzy_lines.replaced_letters(line, changed) >= max(np.maximum(a - b, 0).sum(), np.maximum(b - a, 0).sum())


def test_fuzzy_lines_keep_one_occurrence(spark):
    line = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    docs = spark.createDataFrame([(1, f"{line}\nfirst own line with several words"), (2, f"short\n{line.replace('wordca', 'wordxx')}"), (3, f"{line}.\nshort")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in fuzzy_lines.without_repeated_lines(docs).collect()}
    assert got == {1: f"{line}\nfirst own line with several words", 2: "short", 3: "short"}


def test_repeats_are_found_among_many_lines_of_one_form(spark):
    form = " ".join(f"form{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    spell = lambda n: "".join(chr(97 + int(d)) for d in str(n * 7919 + 10**7))
    lines = [f"{form} {' '.join(spell(12 * pair + i) for i in range(12))} {end}" for pair in range(400) for end in ("one", "two")]
    found = fuzzy_lines.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), min_similarity=0.99).collect()
    assert {r.doc_id for r in found} == set(range(1, 800, 2))


def test_lines_with_some_changed_words_are_found_at_every_length(spark):
    rng, lines = random.Random(3), []
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
    for n_words, changes in ((7, 1), (15, 1), (30, 2), (70, 5), (150, 10)):  # made-up lines and their edited copies
        for _ in range(100):
            own = [word() for _ in range(n_words)]
            copy = list(own)
            for i in rng.sample(range(n_words), changes):
                copy[i] = copy[i][:-2] + "zq"[:len(copy[i])]
            lines += [" ".join(own), " ".join(copy)]
    found = {r.doc_id for r in fuzzy_lines.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()}
    for start in range(0, 1000, 200):
        similar = {i + 1 for i in range(start, start + 200, 2) if 2 * (lines[i].count(" ") // 14 or 1) <= 0.1 * len(lines[i])}
        assert len(found & similar) >= 0.9 * len(similar) > 50
    assert found <= set(range(1, 1000, 2))


def test_archives_round_trip_with_chunks_and_revisits(spark, tmp_path):
    html = {1: "é" * 700, 2: "x" * 150, 3: "x" * 150, 4: "tiny", 5: "tiny", 6: None, None: "x" * 150}
    pages = spark.createDataFrame([(i, "http://a b\n.example/" if i == 1 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), chunk_bytes=101, archive_bytes=500)
    got = {r.page_id: r for r in warc.read_records(spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(str(tmp_path / "w"))).collect()}
    assert len(got) == len(html) and all(r.intact for r in got.values())
    for i, h in html.items():
        body = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 2) if i in (3, None) else ("response", None))


def test_main_text_drops_furniture_and_template_text(spark):
    page = ("<html><body><div class=top>Site {0}</div><nav><a>Menu {0}</a></nav><div id=body><h1>Title {0}</h1><p>Fish &amp;  chips<br>{1}<p>More <b>te</b>xt {0}"
            "<div class=promo-box>Buy</div><p>Thanks for reading us</div><div class='comments'><p>Nice {0}</p></div><footer>(c)</footer></body></html>")
    pages = spark.createDataFrame([(i, "http://h.example/x", page.format(i, f"body {i} " * 30)) for i in range(8)] + [(8, None, None), (9, "x", "")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert got[3].text == "Title 3\n\nFish & chips " + ("body 3 " * 30).strip() + "\n\nMore text 3"
    assert got[3].n_chars == len(got[3].text) and got[8].text == got[9].text == ""


def test_copies_of_one_article_keep_their_text(spark):
    page = "<html><body><nav>Menu {0}</nav><div class=story><p>Rain fell over the old houses.</p><p>People walked home.</p></div></body></html>"
    pages = spark.createDataFrame([(i, f"http://copies.example/a?from={i}", page.format(i)) for i in range(7)], "page_id long, url string, html string")
    assert {r.text for r in main_text.extract_main_text(pages).collect()} == {"Rain fell over the old houses.\n\nPeople walked home."}


@pytest.mark.parametrize("page", [
    "<div class=top>Site {0}</div><h1>Title {0}</h1><div class=lede>Lead {0} tells it in short.</div><div class=story><p>{1}</p></div>",
    "<div class=top>Site {0}</div><article><h1>Title {0}</h1><div class=lede>Lead {0} tells it in short.</div><div class=story><p>{1}</p></div></article>"])
def test_main_text_keeps_all_parts_of_an_article(spark, page):
    pages = spark.createDataFrame([(i, "http://parts.example/x", f"<html><body>{page.format(i, f'body {i} ' * 30)}</body></html>") for i in range(8)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {i: f"Title {i}\n\nLead {i} tells it in short.\n\n{(f'body {i} ' * 30).strip()}" for i in range(8)}
