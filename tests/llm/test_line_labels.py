"""Line labels on made-up pages, decoding against all sequences, and the basic measures against a plain restatement."""

import itertools
import random
import re

import numpy as np

from namelink.llm import line_crf

MENU = ["Home | About | Contact", "Login | Register | Help", "Copyright 2020 | All rights reserved | 100"]


def page(pick):
    words = "the river runs past old stone houses where people sold bread and fish every morning".split()
    body = [" ".join(pick.choices(words, k=40)).capitalize() + "." for _ in range(4)]
    return "\n".join([*MENU[:2], *body, MENU[2]])


def test_menu_lines_around_prose_get_their_own_label(spark):
    pick = random.Random(3)
    docs = spark.createDataFrame([(i, page(pick)) for i in range(60)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id bigint, quality int")
    rows = line_crf.judge_lines(docs, line_crf.fit(docs, labels)).collect()
    assert all(r.content_lines == [False, False, True, True, True, True, False] and r.kept for r in rows)


def test_lines_of_copies_are_no_furniture(spark):
    docs = spark.createDataFrame([(i, "a line\nthe longest line of this text") for i in range(20)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id bigint, quality int")
    assert all(r.content_lines == [True, True] for r in line_crf.judge_lines(docs, line_crf.fit(docs, labels)).collect())


def test_decoding_finds_the_best_of_all_sequences():
    draw = np.random.default_rng(5)
    for length in range(1, 8):
        emission, transition = draw.normal(size=(length, 2)), draw.normal(size=(2, 2))

        def total(labels):
            steps = sum(transition[a, b] for a, b in itertools.pairwise(labels))
            return steps + sum(emission[i, label] for i, label in enumerate(labels))

        assert line_crf.viterbi(emission, transition) == [bool(v) for v in max(itertools.product((0, 1), repeat=length), key=total)]
    assert line_crf.viterbi(np.zeros((3, 2)), np.zeros((2, 2))) == [True] * 3


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    full = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated), failed


def test_basic_measures(spark):
    pick = random.Random(9)
    pieces = ["a", "b", "é", "#", "<x>", " ", "  ", "\n", "\t", "\r\n", " ", "word", "\x0b"]
    texts = [None, "", " \n ", *("".join(pick.choices(pieces, k=pick.choice((5, 60, 400)))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    for r in line_crf.judge_lines(docs, line_crf.fit(docs, none)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(texts[r.doc_id])
