"""Fill-in-the-middle documents against string slicing, and the exact round trip. All texts are made up."""

import hashlib
import re

from labflow.llm import fill_in_middle as fim
from labflow.llm.fill_in_middle import Arrangement

TEXTS = [None, "", "one", "one\n", "\n", "\n\n\n", "a\nb\nc", "a\nb\nc\n", "é\n🙂🙂\nß", "with <P> inside\nb", "<M>", "<\nP>\n<", "M>\n<P\n>",
         "\r\nx\r\n", "word " * 300_000 + "\nlast"]


def expected(doc_id, text, how):
    """The same arrangement with string slices."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{how.seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in how.sentinels) or h[2] % 100 >= how.percent:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    parts = ["".join(units[i:j]) for i, j in ((0, a), (a, b), (b, len(units)))]
    prefix, suffix, middle = (s + part for s, part in zip(how.sentinels, (parts[0], parts[2], parts[1])))
    spm = h[3] % 100 < how.spm_percent
    return len(units), "spm" if spm else "psm", len(parts[0]), len(parts[1]), (suffix + prefix if spm else prefix + suffix) + middle


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, n int")


def test_documents_equal_string_slices(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS * 6)]
    for how in (Arrangement(), Arrangement(("[pre]", "[suf]", "[mid]"), percent=60, spm_percent=20, seed=3)):
        arranged = fim.rearrange(table(spark, rows), how)
        found = {r.doc_id: r for r in arranged.collect()}
        for i, text in rows:
            want = expected(i, text, how)
            assert tuple(found[i])[1:6] == want
            assert found[i].output_sha256 == hashlib.sha256(want[-1].encode()).hexdigest()
        assert {r.doc_id: r.text for r in fim.restore(arranged, how).collect()} == {i: t or "" for i, t in rows}
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}


def test_odd_rows(spark):
    rows = [(None, "a\nb"), (7, "a\nb"), (7, "a\nb")]
    found = fim.rearrange(table(spark, rows)).collect()
    assert len(found) == 3 and {r.form for r in found if r.doc_id is None} == {"plain"}
    assert len({tuple(r) for r in found if r.doc_id == 7}) == 1
    assert fim.restore(fim.rearrange(table(spark, []))).count() == 0


def test_cutting_splits_descriptors():
    pieces = [(0, 10, 5), (1, 0, 3), (0, 40, 2)]
    for at in range(11):
        before, after = fim.cut(pieces, at)
        spell = lambda ps: [(buffer, start + i) for buffer, start, length in ps for i in range(length)]
        assert spell(before) + spell(after) == spell(pieces) and len(spell(before)) == at
