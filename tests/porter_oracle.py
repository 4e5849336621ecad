"""A plain-Python Porter stemmer used only as a test oracle.

It follows the algorithm's published description character by character
(with the variant rules documented in ``topicforge.functions.stemming``) so
that the Spark expression version can be compared with it term by term.
"""

from __future__ import annotations


def _is_cons(word: str, i: int) -> bool:
    ch = word[i]
    if ch in "aeiou":
        return False
    if ch == "y":
        return True if i == 0 else not _is_cons(word, i - 1)
    return True


def _measure(stem: str) -> int:
    pattern = "".join("c" if _is_cons(stem, i) else "v" for i in range(len(stem)))
    return pattern.count("vc")


def _has_vowel(stem: str) -> bool:
    return any(not _is_cons(stem, i) for i in range(len(stem)))


def _double_cons(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_cons(word, len(word) - 1)


def _cvc(word: str) -> bool:
    n = len(word)
    if n < 3:
        return False
    if not (_is_cons(word, n - 1) and not _is_cons(word, n - 2) and _is_cons(word, n - 3)):
        return False
    return word[-1] not in "wxy"


def _replace_first(word, rules, min_m):
    for suffix, repl in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            if _measure(stem) > min_m:
                return stem + repl
            return word
    return word


STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("logi", "log"),
]
STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""), ("ness", "")]
STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
         "ism", "ate", "iti", "ous", "ive", "ize"]


def stem(word: str) -> str:
    if len(word) <= 2:
        return word
    w = word
    # 1a
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("s") and not w.endswith("ss"):
        w = w[:-1]
    # 1b
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    else:
        cut = 0
        if w.endswith("ed") and _has_vowel(w[:-2]):
            cut = 2
        elif w.endswith("ing") and _has_vowel(w[:-3]):
            cut = 3
        if cut:
            w = w[:-cut]
            if w.endswith("at") or w.endswith("bl") or w.endswith("iz"):
                w = w + "e"
            elif _double_cons(w):
                if w[-1] not in "lsz":
                    w = w[:-1]
            elif _measure(w) == 1 and _cvc(w):
                w = w + "e"
    # 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    w = _replace_first(w, STEP2, 0)
    w = _replace_first(w, STEP3, 0)
    # 4
    for suffix in STEP4:
        if w.endswith(suffix):
            stem_part = w[: len(w) - len(suffix)]
            ok = _measure(stem_part) > 1
            if suffix == "ion":
                ok = ok and len(stem_part) > 0 and stem_part[-1] in "st"
            if ok:
                w = stem_part
            break
    # 5
    m_before = _measure(w)
    if w.endswith("e"):
        a = _measure(w[:-1])
        if a > 1 or (a == 1 and not _cvc(w[:-1])):
            w = w[:-1]
    if w.endswith("ll") and m_before > 1:
        w = w[:-1]
    return w
