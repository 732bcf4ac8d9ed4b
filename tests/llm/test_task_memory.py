"""What tasks hold in memory while they learn from many texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from labflow.llm import context_tree, language


def _made_up_words(n: int) -> list[str]:
    letters = np.random.default_rng(3).integers(97, 117, (n, 7), dtype=np.uint8)
    return [row.tobytes().decode() for row in letters]


def test_counts_of_repeated_texts_take_no_more_memory():
    text = " ".join(_made_up_words(60_000))

    def peak(copies: int) -> int:
        group = pa.table({"text": [text] * copies, "learn": [True] * copies, "part": pa.array([0] * copies, pa.int32())})
        tracemalloc.start()
        counts = context_tree._group_counts(group)
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert set(counts.filter(pa.compute.invert(counts["gram"]))["own"].to_pylist()) >= {copies}
        return used

    assert peak(24) < 1.5 * peak(4)


def test_automaton_is_small_and_finds_longest_phrases():
    text = " " + " ".join(_made_up_words(4_000)) + " "
    automaton = language.build_automaton(text.encode())
    assert sum(x.nbytes for x in vars(automaton).values() if isinstance(x, np.ndarray)) < 60 * len(text)
    words = [*text.split()[:50], "abcdefg", "zzz", "a", "kkkkkkkk", "anzbnc"]
    data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([len(w) for w in words])

    def cuts(word: str) -> int:
        n, phrase = 1, " "
        for c in word:
            if phrase + c in text:
                phrase += c
            else:
                n, phrase = n + 1, c if c in text else ""
        return n

    found = language.phrases(automaton, data, ends - [len(w) for w in words], ends)
    assert found.tolist() == [cuts(w) for w in words]
