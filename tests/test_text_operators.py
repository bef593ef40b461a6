"""Text operators on small hand-built corpora, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from weblex.operators import text

LINES = ["The king, the KING!", "don't stop_me 1234", "café 한글", "", "\tKing ", "stop_me now", None]
VOCAB = [" KING\t", "king", "", "the", "don't", "stop_me now", "absent", "   "]


def corpus(spark, lines=LINES, work="w"):
    rows = [(i + 1, work, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, work string, line_no bigint, line string")


def vocab(spark, entries=VOCAB, list_name="list.txt"):
    rows = [(list_name, i + 1, e) for i, e in enumerate(entries)]
    return spark.createDataFrame(rows, "list_name string, line_no bigint, entry string")


def as_dict(df, key="word", value="cnt"):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_is_case_sensitive_and_ascii(spark):
    got = as_dict(text.word_count(corpus(spark)))
    assert got == {"The": 1, "king": 1, "the": 1, "KING": 1, "don": 1, "t": 1, "stop_me": 2,
                   "1234": 1, "caf": 1, "King": 1, "now": 1}


def test_long_word_count_lowercases_after_length_filter(spark):
    got = as_dict(text.long_word_count(corpus(spark)))
    assert got == {"king": 3, "stop_me": 2, "1234": 1}


def test_vocabulary_is_whole_lines_trimmed_and_deduplicated(spark):
    words = sorted(r.word for r in text.normalize_vocabulary(vocab(spark)).collect())
    assert words == ["absent", "don't", "king", "stop_me now", "the"]


def test_vocabulary_word_count_semi_join(spark):
    v = text.normalize_vocabulary(vocab(spark))
    assert as_dict(text.vocabulary_word_count(corpus(spark), v)) == {"king": 3, "the": 2}


def test_self_vocabulary_counts_words_standing_alone(spark):
    c = corpus(spark)
    got = as_dict(text.vocabulary_word_count(c, text.self_vocabulary(c)))
    assert got == {"king": 3}


def test_vocabulary_misses_and_hits_partition_the_vocabulary(spark):
    c, raw = corpus(spark), vocab(spark)
    v = text.normalize_vocabulary(raw)
    misses = {r.word for r in text.vocabulary_misses(c, v).collect()}
    assert misses == {"absent", "don't", "stop_me now"}
    hits = text.vocabulary_hits_per_list(c, raw).collect()
    assert [(r.list_name, r.entries, r.matched, r.hits) for r in hits] == [("list.txt", 5, 2, 5)]


def test_hits_count_each_occurrence_once_per_list(spark):
    raw = vocab(spark, ["king"], "a.txt").unionByName(vocab(spark, ["KING", "now"], "b.txt"))
    got = {r.list_name: (r.entries, r.matched, r.hits)
           for r in text.vocabulary_hits_per_list(corpus(spark), raw).collect()}
    assert got == {"a.txt": (1, 1, 3), "b.txt": (2, 2, 4)}


def test_tokenize_positions_and_law(spark):
    toks = text.tokenize(corpus(spark))
    first = [(r.pos, r.word) for r in toks.filter("line_id = 1").orderBy("pos").collect()]
    assert first == [(0, "The"), (1, "king"), (2, "the"), (3, "KING")]
    regrouped = as_dict(toks.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))
    assert regrouped == as_dict(text.word_count(corpus(spark)))


def test_bigrams_stay_within_lines(spark):
    got = {(r.first, r.second): r.cnt for r in text.word_bigram_count(corpus(spark)).collect()}
    assert got == {("the", "king"): 2, ("king", "the"): 1, ("don", "t"): 1, ("t", "stop_me"): 1,
                   ("stop_me", "1234"): 1, ("stop_me", "now"): 1}
    assert sum(got.values()) == 3 + 3 + 0 + 0 + 0 + 1


def test_distinct_word_count_and_empty_corpus(spark):
    r = text.distinct_word_count(corpus(spark)).first()
    assert (r.tokens, r.words, r.lines) == (12, 11, 6)
    empty = text.distinct_word_count(corpus(spark, [])).first()
    assert (empty.tokens, empty.words, empty.lines) == (0, 0, 0)


def test_top_words_keeps_ties_at_the_cut(spark):
    c = corpus(spark, ["a a a b b c c d", "e"])
    got = {(r.word, r.cnt, r.rnk) for r in text.top_words(c, 2).collect()}
    assert got == {("a", 3, 1), ("b", 2, 2), ("c", 2, 2)}
    got3 = {(r.word, r.rnk) for r in text.top_words(c, 4).collect()}
    assert got3 == {("a", 1), ("b", 2), ("c", 2), ("d", 4), ("e", 4)}


def test_word_document_frequency(spark):
    c = corpus(spark, ["The the", "x"], "w1").unionByName(corpus(spark, ["THE y"], "w2"))
    got = {r.word: (r.works, r.cnt) for r in text.word_document_frequency(c).collect()}
    assert got == {"the": (2, 3), "x": (1, 1), "y": (1, 1)}


def test_tfidf_scores_and_ties(spark):
    import math

    c = corpus(spark, ["a a b"], "w1").unionByName(corpus(spark, ["a c"], "w2"))
    got = {(r.work, r.word): (round(r.score, 9), r.rnk)
           for r in text.tfidf_top_words_per_work(c, 10).collect()}
    ln2 = math.log(2)
    assert got == {("w1", "a"): (0.0, 2), ("w1", "b"): (round(ln2 / 3, 9), 1),
                   ("w2", "a"): (0.0, 2), ("w2", "c"): (round(ln2 / 2, 9), 1)}


def test_corpus_quality_summary(spark):
    c = corpus(spark, ["ab c", "", " \t", "x\r", None, "é한"])
    r = text.corpus_quality_summary(c).first()
    assert (r.lines, r.null_lines, r.empty_lines, r.blank_lines, r.cr_lines, r.tokens,
            r.max_chars) == (6, 1, 1, 1, 1, 3, 4)
