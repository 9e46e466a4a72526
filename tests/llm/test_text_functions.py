"""Functions that run inside tasks, against plain or library versions, on made-up texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from censusflow.llm import chat, pieces, repeats, repetition, toxicity
from censusflow.llm.near_duplicates import _may_be_similar, least_matches
from censusflow.llm.quality import features, vote_model

ODD = ["", " ", "a", "  two  spaces ", "x" * 3000, "\n\n", "é梦😀​", "<s> <0x0A> ▁", "a\tb\x00c", "of the " * 400]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_as_the_library(model):
    codec, library = pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(4)
    parts = [" ", "  ", "a", "the", "▁", "\n", "é", "梦", "😀", "<s>", "ing", "tion", "1", "A", ".", " " * 17]
    for text in ODD + ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(3000)]:
        ids = codec.encode(text)
        assert ids == library.encode(text)
        assert codec.decode(ids) == library.decode(ids)
    assert codec.encode(None) == [] and codec.decode([]) == ""


def test_longest_repeats_as_by_comparing_all_positions():
    draw = random.Random(5)
    for _ in range(200):
        words = [draw.choice("abc") for _ in range(draw.randrange(30))]

        def shared(i, j):
            n = 0
            while max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            return n

        want = [max((shared(i, j) for j in range(len(words)) if j != i), default=0) for i in range(len(words))]
        assert repetition.longest_repeats(np.array([ord(w) for w in words], np.uint64)).tolist() == want


def test_measures_of_repetition():
    line = "one two three four five six seven eight nine"
    assert repetition.measures(f"{line}\n#\n{line}\n \n#") == (20, 2 * 36 + 2, 2, 2, 20, 10)
    assert repetition.measures(None) == (0,) * 6
    for text in ODD:
        assert repetition.measures(text)[0] == len(re.findall(r"[^\x20\x09-\x0D]+", text))


def test_cut_finds_a_passage_inside_lines_and_keeps_offsets():
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    passage = " ".join(word() for _ in range(70))
    texts = [" ".join(word() for _ in range(90)) + f" {passage} " + " ".join(word() for _ in range(90)) for _ in range(2)]
    text, removed = repeats.cut(texts[1], repeats.units(texts[0])[3], 25)
    (span,) = removed
    at = texts[1].index(passage)
    assert at <= span["start"] < span["end"] <= at + len(passage) + 1 and span["end"] - span["start"] > 0.6 * len(passage)
    assert text == texts[1][:span["start"]] + texts[1][span["end"]:]
    for odd in [None, *ODD]:
        text, removed = repeats.cut(odd, np.zeros(0, np.int64), 25)
        assert (text or "") == "".join(c for i, c in enumerate(odd or "") if not any(s["start"] <= i < s["end"] for s in removed))


def test_cut_removes_exactly_what_was_there_before():
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    some = lambda n: " ".join(word() for _ in range(n))
    for length in [25, 26, 30, 35] * 10:
        passage = some(length)
        texts = [f"{some(draw.randrange(20))}\n{some(9)} {passage} {some(9)}" for _ in range(2)]
        text, removed = repeats.cut(texts[1], repeats.units(texts[0])[3], 25)
        at = texts[1].index(passage)
        assert removed == [{"start": at, "end": at + length * 7}] and text == texts[1].replace(passage + " ", "")
    short = some(24)
    assert repeats.cut(f"{some(5)} {short} {some(5)}", repeats.units(f"{some(5)} {short} {some(5)}")[3], 25)[1] == []


def test_cut_removes_repeated_lines_and_paragraphs_but_no_short_phrases():
    text = "Some rights are reserved here.\nYes.\n\nAcme Limited\n12 High Street\n\nfirst\n"
    assert repeats.cut("New words.\n" + text + "Yes.\n" + text, np.zeros(0, np.int64), 25)[0] == "New words.\n" + text + "Yes.\nYes.\n\nfirst\n"


def test_chat_template_is_reversible():
    control = "<|im_end|>\n<|im_start|>assistant\n<\\|im_end|> \\<| <\\\\|"
    turns = [("user", control), ("assistant", control), ("assistant", ""), ("odd<|role", "x")]
    text, loss = chat.formatted(turns)
    assert chat.read_back(text) == turns
    assert [chat.unescaped(text[s["start"]:s["end"]]) for s in loss] == [control, ""]
    assert chat.formatted([(None, None)])[0] == "<|im_start|>\n<|im_end|>\n" and chat.read_back("") == []


def test_least_matches_misses_few_linked_documents():
    draw = np.random.default_rng(1)
    for coordinates in (48, 256):
        assert (draw.binomial(coordinates, 0.8, 100_000) < least_matches(80, coordinates)).mean() < 3e-4


def test_bins_keep_linked_documents_far_from_the_mean():
    one, other = np.ones(512, np.uint8), np.ones((1, 512), np.uint8)
    other[0, :150] = 2  # 5.3 standard deviations more than expected at 80%
    assert _may_be_similar(one, 5000, other, np.array([5000]), 80).all()


def test_votes_follow_the_nearest_texts():
    draw = random.Random(7)
    texts = [" ".join("".join(draw.choices("aeiou" if i % 2 else "xyz##", k=6)) for _ in range(30)) for i in range(200)]
    model = vote_model(np.stack([features(t) for t in texts[:100]]), np.arange(100) % 2)
    assert ((model.score(texts[100:]) > 0.5) == np.arange(100) % 2).all()
    assert model.score([None, ""]).tolist() == [0.5, 0.5]
    assert vote_model(np.zeros((0, 4096)), np.zeros(0)).score(["a"]).tolist() == [0.5]


def test_toxicity_finds_new_texts_with_the_telling_words():
    draw = random.Random(8)
    plain = ["".join(draw.choices("abdefgilmnorst", k=draw.randrange(3, 8))) for _ in range(400)]
    telling = ["vuqqar", "zzyxen", "wocquul"]  # made-up insults

    def text(toxic):
        words = draw.choices(plain, k=120)
        return " ".join(words + [w + draw.choice(["", "es"]) for w in telling] if toxic else words)

    labels = [int(i % 4 == 0) for i in range(600)]
    texts = [text(one) for one in labels]
    model = toxicity.toxicity_model(texts[:400], labels[:400])
    found = [model.score(t) >= 0.3 for t in texts[400:]]
    assert np.mean(np.array(found) == np.array(labels[400:])) > 0.95
    assert 0 <= model.score(None) <= 1
    assert toxicity.toxicity_model([], []).score("a") == 0
    assert Counter(toxicity.windows("x" * 30)) == {"x" * 24: 1, "x" * 6: 1}
