"""Spelling suggestions and inferred roots against plain loops."""

import random
from collections import Counter, defaultdict

import brute
from sparklex.operators import roots as RT
from sparklex.operators import spelling as SP
from sparklex.plans import lexicon as PL


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near_words(unlisted, listed, n):
    """Every pair of words compared."""
    for word in unlisted:
        most = 2 if len(word) > 5 else 1
        found = defaultdict(list)
        for other in listed:
            if other and abs(len(word) - len(other)) <= most:
                found[distance(word, other)].append(other)
        least = min(found, default=9)
        if least <= most:
            for rank, other in enumerate(sorted(found[least], key=lambda w: (-n.get(w, 0), w)), 1):
                yield word, other, least, n.get(other, 0), rank


def as_tuples(df):
    return Counter(tuple(r) for r in df.collect())


def test_suggest_spellings(spark, data_dir):
    fetches = [r for r in brute.table(data_dir, "dict_pages") if r["status"] in (200, 404)]
    pages = brute.latest(fetches, "word")
    n = Counter(w for _, _, w in brute.tokens(data_dir))
    unlisted = [w for w in n if w in pages and pages[w]["status"] == 404]
    listed = [w for w, p in pages.items() if p["status"] == 200 and w is not None]
    assert as_tuples(PL.suggest_spellings(spark, data_dir)) == Counter(near_words(unlisted, listed, n))


def test_suggestions_for_words_of_all_lengths(spark):
    r = random.Random(5)
    letters = "abé𝄞"

    def edited(word, times):
        word = list(word)
        for _ in range(times):
            i = r.randint(0, len(word))
            word[i:i + r.randint(0, 1)] = r.choices(letters, k=r.randint(0, 1))
        return "".join(word)

    unlisted = {"".join(r.choices(letters, k=k)) for k in [*range(1, 9)] * 6 + [*range(18, 34)] * 3 + [400]} | {""}
    listed = {edited(w, r.randint(1, 3)) for w in unlisted for _ in range(6)} - unlisted | {""}
    n = {w: r.randint(1, 3) for w in sorted(listed)[::2]}
    one = lambda words: spark.createDataFrame([(w,) for w in words], "words string")
    got = SP.suggestions(one(unlisted), one(listed), spark.createDataFrame(list(n.items()), "words string, n long"))
    expected = Counter(near_words(unlisted, listed, n))
    assert as_tuples(got) == expected
    assert {len(w) > SP.LONG for w, *_ in expected} == {True, False}


def roots_of(vocab, pages):
    """``pages``: word to (status, kata_dasar, kata_terbitan)."""
    support, listed = defaultdict(set), set()
    for word, (_, _, derived) in pages.items():
        for item in derived.split(", ") if derived != "-" else []:
            listed.add(item)
            for i in range(len(item)):
                if word and item != word and item.startswith(word, i):
                    support[item[:i], item[i + len(word):]].add((word, item))
    for word, n in vocab.items():
        if word in listed or (word in pages and pages[word][1] not in (None, "", "-")):
            continue
        fits = [(-len(s), len(p) + len(q), word[len(p):len(word) - len(q)], len(p), p, q) for (p, q), s in support.items()
                if len(word) > len(p) + len(q) and word.startswith(p) and word.endswith(q)]
        fits = [f for f in fits if pages.get(f[2], [None])[0] == 200]
        best = min(fits, default=None)
        yield (word, n, best[2], best[4], best[5], -best[0]) if best else (word, n, None, None, None, None)


def test_infer_roots(spark, data_dir):
    pages = {w: (p["status"], p["kata_dasar"], p["kata_terbitan"]) for w, p in brute.pages_by_word(data_dir).items()}
    vocab = Counter(w for _, _, w in brute.tokens(data_dir))
    assert as_tuples(PL.infer_roots(spark, data_dir)) == Counter(roots_of(vocab, pages))


def test_roots_by_support_length_and_order(spark):
    pages = {"ajar": (200, "-", "pelajar, ajaran, mengajar"), "makan": (200, None, "makanan, pemakan, makan"), "main": (200, "", "mainan"),
             "a": (200, "-", "aa, aaa"), "minum": (404, "-", "-"), "ajaranan": (200, "akar", "-"), "mainana": (200, "-", "-"), "": (200, "-", "x")}
    vocab = dict.fromkeys(["minuman", "mainana", "mainanan", "ajaranan", "pelajaran", "aaaa", "aan", "lain", "", "pemain", "makan"], 2)
    got = RT.inferred_roots(
        spark.createDataFrame(list(vocab.items()), "words string, n long"),
        spark.createDataFrame([(w, *p) for w, p in pages.items()], "word string, status int, kata_dasar string, kata_terbitan string"))
    assert as_tuples(got) == Counter(roots_of(vocab, pages))
    none = RT.inferred_roots(spark.createDataFrame([("a", 1)], "words string, n long"),
                             spark.createDataFrame([], "word string, status int, kata_dasar string, kata_terbitan string"))
    assert as_tuples(none) == Counter([("a", 1, None, None, None, None)])
