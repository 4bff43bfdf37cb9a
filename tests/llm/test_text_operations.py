"""Corpus operations on small texts made up for the tests, against plain Python."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopstream.llm.components import components
from shopstream.llm.exact_search import nearest, whole_components
from shopstream.llm.fingerprints import added, as_text, likeness, paragraph_sums, removed
from shopstream.llm.language import UNKNOWN, learn_profiles, with_language
from shopstream.llm.line_spread import boilerplate_lines
from shopstream.llm.mixing import hypergeometric, mixed, shuffled_shards, splitting_tree
from shopstream.llm.near_duplicates import near_duplicates
from shopstream.llm.packing import best_two_fit, packed_documents
from shopstream.llm.preferences import preference_examples
from shopstream.llm.repeated_passages import repeated_passages
from shopstream.llm.tokens import WordTokenizer
from shopstream.llm.toxicity import Lexicon, learn_terms, toxicity, with_toxicity

# Columns whose names an operation might use itself.
DOCS = "doc_id long, text string, lang string, source string, size int, block string, score string, prefix string, group_id string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD_TEXTS = [None, "", "   \n\t", "one", "One two THREE", "é ü 中文 ,.;", "a b  c's it's", "word " * 3000, "x" * 20_000, "\n\n\n"]


def make_docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, 1, "b", "s", "p", "g") for i, text, lang, source in rows], DOCS)


def words(count, seed, vocabulary=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None if i % 3 else "en", None if i % 2 else "s") for i, text in enumerate(ODD_TEXTS)]
    return make_docs(spark, [*rows, (None, "no id", None, None), rows[3], rows[3]])


def brute_components(texts):
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in texts}


@pytest.mark.parametrize("block", [2**19, 300])
def test_near_copies_match_pairwise_comparison(spark, block):
    texts, pick = {}, random.Random(5)
    for base in range(12):
        original = words(120 if base % 2 else 30, base, 10_000)
        for copy in range(8):
            edited = list(original)
            for _ in range(copy % 4):
                edited[pick.randrange(len(edited))] = f"new{pick.random()}"
            texts[base * 10 + copy] = " ".join(edited)
    texts |= {500: "", 501: None, 502: "one two", 503: "ONE two", 504: "one two three"}
    found = near_duplicates(make_docs(spark, [(i, t, None, None) for i, t in texts.items()]), block_shingles=block)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_components(texts)


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_remembered_words_give_the_tokenizer_s_ids():
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as file:
        own = WordTokenizer(file.read())
    plain = Tokenizer.from_file(TOKENIZER)
    texts = [*ODD_TEXTS, "<|endoftext|>", "One<|startoftext|>two <|endoftext|> three", "not special: <|EndOfText|> here", "He said, 'it's fine.' Then...", "A.B,C 12.5% İstanbul ΟΔΟΣ <|endoftext|> é,", "mixed Ünï,. x)."]
    for text, ids in zip(texts, own.ids(pa.array(texts, pa.string())), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_packing_places_every_token_once(spark, odd_docs):
    rows = packed_documents(odd_docs, TOKENIZER, sequence_tokens=64, group_pieces=40).collect()
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for spans in filled.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    assert Counter(r.doc_id for r in rows if r.piece == 0) == Counter(r.doc_id for r in odd_docs.collect())
    empty = next(r for r in rows if r.doc_id == 0)
    assert (empty.length, empty.ids_crc32) == (1, zlib.crc32(b"\0\0\0\0"))


def test_two_smaller_pieces_replace_one():
    # Greedy fills 6+3 and leaves a gap of 1; 2+2 in place of the 3 closes it.
    bins, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 0]
    lengths = np.random.default_rng(1).integers(1, 101, 3000)
    bins, offsets = best_two_fit(lengths, 100)
    assert np.bincount(bins, lengths).max() <= 100
    assert bins.max() + 1 <= 1.01 * lengths.sum() / 100 + 1


def test_mix_meets_targets_and_repeats_itself(spark):
    pick = random.Random(3)
    rows = [(i, " ".join(words(pick.randrange(1, 60), i)), None, "abc"[i % 7 % 3] if i % 10 else None) for i in range(600)]
    docs = make_docs(spark, rows)
    weights = spark.createDataFrame([("a", 1), ("b", 2), ("c", 9), (None, 1)], "source string, weight int")
    first = {r.doc_id: r for r in mixed(docs, weights, block_words=500, shard_blocks=3).collect()}
    assert first == {r.doc_id: r for r in mixed(docs, weights, block_words=500, shard_blocks=3).collect()}
    source = {i: s for i, _, _, s in rows}
    for name in ["a", "b", "c", None]:
        part = [r for i, r in first.items() if source[i] == name]
        size = sum(r.size for r in part)
        assert {r.source_size for r in part} == {size} and part[0].target <= 3 * size + 1e-6
        assert abs(sum(r.taken for r in part) - part[0].target) <= 60
        assert all(r.taken == r.size * len(r.copies) and len(r.copies) <= 3 for r in part)
    assert sum({source[i]: r.target for i, r in first.items()}.values()) == pytest.approx(sum(r.size for r in first.values()))
    whole = shuffled_shards(docs, mixed(docs, weights, block_words=500, shard_blocks=3))
    assert whole.columns == docs.columns and whole.count() == sum(len(r.copies) for r in first.values())


def test_splitting_tree_keeps_quotas_exact(spark):
    quotas = spark.createDataFrame([("a", 1000), ("b", 37), (None, 3)], "source string, blocks long")
    leaves = splitting_tree(quotas, 16, 1)
    assert {r.source: r.blocks for r in leaves.groupBy("source").agg(F.sum("blocks").alias("blocks")).collect()} == {"a": 1000, "b": 37, None: 3}
    per_shard = [r.blocks for r in leaves.groupBy("shard").agg(F.sum("blocks").alias("blocks")).collect()]
    assert len(per_shard) == 65 and max(per_shard) <= 17 and min(per_shard) >= 14


def test_hypergeometric_draws_have_the_right_mean_and_spread(spark):
    chance = (F.col("id") + 0.5) / 2000
    n = [F.lit(x).cast("long") for x in (50, 20, 10)]
    row = spark.range(2000).select(hypergeometric(*n, chance).alias("x")).agg(F.avg("x"), F.variance("x"), F.min("x"), F.max("x")).first()
    assert row[0] == pytest.approx(4.0, abs=0.02) and row[1] == pytest.approx(10 * 0.4 * 0.6 * 40 / 49, abs=0.05) and row[2] >= 0 and row[3] <= 10


def test_languages_are_told_apart(spark, odd_docs):
    samples = {"en": "the cat sat on the mat and the dog barked at the moon", "de": "der hund und die katze schlafen unter dem großen tisch"}
    docs = make_docs(spark, [(i, f"{samples[lang]} {i}", lang, None) for i, lang in enumerate(["en", "de"] * 5)])
    profiles = learn_profiles(docs)
    asked = make_docs(spark, [(1, "the moon and the mat", None, None), (2, "die katze und der tisch", None, None)])
    assert {r.doc_id: r.lang_pred for r in with_language(asked, profiles).collect()} == {1: "en", 2: "de"}
    odd = with_language(odd_docs, profiles).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.doc_id for r in odd if r.lang_pred == UNKNOWN} == {0, 1, 2, 9}
    assert with_language(asked, {}).first().lang_pred == UNKNOWN and learn_profiles(docs.limit(0)) == {}


def test_rare_languages_keep_their_profile_in_a_sample(spark):
    rows = [(i, "the cat sat on the mat", "en", None) for i in range(3000)] + [(5000, "der hund schläft", "de", None)]
    assert set(learn_profiles(make_docs(spark, rows), sample_docs=100)) == {"en", "de"}


def test_toxic_clauses_outweigh_quoted_ones(spark, odd_docs):
    lexicon = Lexicon({"zorg*": 5.0})
    assert toxicity("You are a zorgling.", lexicon) > toxicity("A zorgling.", lexicon) > toxicity("He said they met a zorgling.", lexicon)
    assert toxicity("They are not zorglings.", lexicon) < toxicity("They are zorglings.", lexicon)
    assert toxicity("He said\nyou zorgling", lexicon) == toxicity("He said.\nyou zorgling", lexicon) > toxicity("He said you zorgling", lexicon)
    assert toxicity("kill the process", lexicon) < 0.1 < toxicity("you: hello. they will kill", lexicon)
    assert all(0 <= r.score <= 1 for r in with_toxicity(odd_docs, {}).collect())
    # Made-up labels: documents with "blurg" words are toxic.
    labelled = spark.createDataFrame([(i, " ".join([*words(20, i), *(["blurgish"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(200)], "doc_id long, text string, toxic int")
    assert "blurgish" in learn_terms(labelled, labelled) and learn_terms(labelled, labelled.limit(0)) == {}


def test_repeated_passages_leave_the_first_and_keep_offsets(spark, odd_docs):
    passage = "\n".join(" ".join(words(30, s)) for s in (1, 2))
    texts = {1: f"start of one\n{passage}\nend of one", 2: f"another start\n{passage.upper()}\nanother end", 3: "start of one\nshort repeat only"}
    found = {r.doc_id: r for r in repeated_passages(make_docs(spark, [(i, t, None, None) for i, t in texts.items()])).collect()}
    assert set(found) == {2}
    cut = found[2].passages[0]
    assert texts[2][cut.start : cut.start + cut.length] == passage.upper() and (cut.kept_doc_id, cut.kept_start, cut.words) == (1, len("start of one\n"), 60)
    assert found[2].clean_text == "another start\nanother end"
    # One word 3,000 times: the first fifty stay, the rest repeat them.
    assert {r.doc_id: r.removed_words for r in repeated_passages(odd_docs).collect()} == {7: 2950}


def test_repeated_passages_inside_lines(spark):
    clause = [" ".join(words(12, s)) + "," for s in range(5)]
    texts = {1: "some text before it " + " ".join(clause) + " and after", 2: "another beginning. " + " ".join(clause) + " another end of a line"}
    [found] = repeated_passages(make_docs(spark, [(i, t, None, None) for i, t in texts.items()])).collect()
    assert (found.doc_id, found.removed_words) == (2, 60) and found.clean_text == "another beginning. another end of a line"


def test_repeated_passages_start_and_end_at_any_word(spark):
    pick, texts = random.Random(8), {}
    for i in range(60):
        # Every third text has no punctuation at all.
        text = [word + ("," if i % 3 and pick.random() < 0.1 else "") for word in words(200, 100 + i, 10_000)]
        if i:
            source, size = texts[pick.randrange(i)], 47 + i % 8
            at, to = pick.randrange(len(source) - size), pick.randrange(len(text))
            text[to:to] = source[at : at + size]
        texts[i] = text
    seen, expected = set(), {}
    for i, text in texts.items():
        runs = [tuple(text[k : k + 50]) for k in range(len(text) - 49)]
        repeated = {k + j for k, run in enumerate(runs) if run in seen for j in range(50)}
        if repeated:
            expected[i] = " ".join(word for k, word in enumerate(text) if k not in repeated)
        seen.update(runs)
    found = repeated_passages(make_docs(spark, [(i, " ".join(text), None, None) for i, text in texts.items()])).collect()
    assert len(expected) > 30 and {r.doc_id: r.clean_text.strip() for r in found} == expected


def test_boilerplate_counts_sites_not_occurrences(spark, odd_docs):
    shared, local = "share this page with your friends", "only one site ever says this line"
    rows = [(i, f"text number {i} of its own\n{shared}\n{local if i < 12 else 'other words ' + str(i) + ' here too'}", None, "one" if i < 12 else f"site{i}") for i in range(30)]
    found = {r.doc_id: r for r in boilerplate_lines(make_docs(spark, rows)).collect()}
    assert set(found) == set(range(1, 30)) and all(r.removed == [1] for r in found.values())
    assert found[5].clean_text == f"text number 5 of its own\n{local}"
    exact = boilerplate_lines(make_docs(spark, rows), min_sites=19).count(), boilerplate_lines(make_docs(spark, rows), min_sites=20).count()
    assert exact == (29, 0)
    assert boilerplate_lines(odd_docs).count() == 0


def test_short_boilerplate_lines_count_and_blank_ones_stay(spark):
    rows = [(i, f"text number {i}\n \t\nShare\n\nAll rights reserved.", None, f"site{i}") for i in range(12)]
    found = {r.doc_id: r for r in boilerplate_lines(make_docs(spark, rows)).collect()}
    assert set(found) == set(range(1, 12)) and all(r.removed == [2, 4] for r in found.values())
    assert found[3].clean_text == "text number 3\n \t\n"


def test_line_ends_do_not_tell_lines_apart(spark):
    rows = [(i, f"text number {i}\r\nAll rights reserved.{chr(13) if i % 2 else ''}\nend {i}", None, f"site{i}") for i in range(12)]
    found = {r.doc_id: r for r in boilerplate_lines(make_docs(spark, rows)).collect()}
    assert set(found) == set(range(1, 12)) and found[3].clean_text == "text number 3\r\nend 3"


def test_fingerprints_add_up_and_ignore_order(spark):
    texts = spark.createDataFrame([("a, b.\nc d e\nf", "f\na, b.\nc d e", "a, b.\nf", "c d e", None)], "t string, shuffled string, short string, line string, none string")
    sums = {c: paragraph_sums(F.col(c)) for c in texts.columns}
    row = texts.select(
        (sums["t"] == sums["shuffled"]).alias("order"),
        (added(sums["short"], sums["line"]) == sums["t"]).alias("insert"),
        (removed(sums["t"], sums["line"]) == sums["short"]).alias("delete"),
        (sums["none"] == paragraph_sums(F.lit(""))).alias("null_is_empty"),
        (as_text(sums["t"]) != as_text(sums["short"])).alias("differ"),
    ).first()
    assert all(row), row
    near = texts.select(likeness(sums["t"], sums["shuffled"]), likeness(sums["t"], sums["short"]), likeness(sums["line"], sums["short"])).first()
    assert near[0] == 1 and 1 > near[1] > near[2] >= 0


def test_edited_text_without_punctuation_stays_alike(spark):
    text, other = words(400, 1, 10_000), words(400, 2, 10_000)
    rows = spark.createDataFrame([(" ".join(text), " ".join(text[:300] + other[:100]), " ".join(other))], "text string, edited string, other string")
    sums = {c: paragraph_sums(F.col(c)) for c in rows.columns}
    edited, unrelated = rows.select(likeness(sums["text"], sums["edited"]), likeness(sums["text"], sums["other"])).first()
    assert edited > 0.5 > unrelated


def test_long_repetitive_texts_stay_alike(spark):
    rows = spark.createDataFrame([("word " * 80_000, "word " * 60_000 + "other " * 20_000)], "text string, edited string")
    assert rows.select(likeness(paragraph_sums(F.col("text")), paragraph_sums(F.col("edited")))).first()[0] > 0.9


def test_search_equals_all_products(spark):
    values = np.random.default_rng(2).normal(size=(500, 12)).round(2)
    values[10] = values[11]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [2.0])]
    vectors = whole_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = defaultdict(list)
    for r in nearest(vectors, vectors.where("vec_id % 50 = 0"), block_vectors=150, block_queries=4).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(values * 256).astype(int)
    for query in range(0, 500, 50):
        scores = [(-int(whole[query] @ whole[i]), i) for i in range(500) if i != query]
        assert found[query] == [(i, -s) for s, i in sorted(scores)[:5]]


def test_preferences_split_after_the_shared_turns(spark):
    turn = "struct<role:string,text:string>"
    question, answer, other = ("user", "why?"), ("assistant", "because"), ("assistant", "no idea")
    rows = [(1, [question, answer], [question, other]), (2, [question], [question]), (3, None, [other]), (4, [(None, None)], []), (5, [answer, question, other], [answer])]
    found = {r.pair_id: r for r in preference_examples(spark.createDataFrame(rows, f"pair_id long, chosen array<{turn}>, rejected array<{turn}>")).collect()}
    assert found[1].prompt == "<|user|>\nwhy?<|end|>\n"
    spans = [found[1].chosen_completion[s.start : s.start + s.length] for s in found[1].chosen_spans]
    assert spans == ["because<|end|>"] and found[1].rejected_completion == "<|assistant|>\nno idea<|end|>\n"
    assert (found[2].chosen_completion, found[2].rejected_completion) == ("", "")
    assert found[3].prompt == "" and found[4].chosen_completion == "<|user|>\n<|end|>\n"
    learned = found[5].chosen_spans[0]
    assert len(found[5].chosen_spans) == 1 and found[5].chosen_completion[learned.start :][: learned.length] == "no idea<|end|>"


def test_empty_tables(spark, odd_docs):
    empty = odd_docs.limit(0)
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    for found in (near_duplicates(empty), mixed(empty, weights), boilerplate_lines(empty), repeated_passages(empty), with_language(empty, {}), with_toxicity(empty, {})):
        assert found.count() == 0


def test_odd_rows_come_back(spark, odd_docs):
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    for found in (near_duplicates(odd_docs), mixed(odd_docs, weights)):
        assert sorted(str(r.doc_id) for r in found.collect()) == sorted(str(r.doc_id) for r in odd_docs.collect())
