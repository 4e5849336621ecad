"""Porter (1980) suffix stripping as native Spark column expressions.

The stemmer runs inside the JVM as a chain of projections, one per step of
the algorithm, so it stays inside whole-stage code generation and never ships
rows to Python.  It is meant to be applied to *distinct* terms (a stem
dictionary) and joined or looked up afterwards, never to every occurrence.

Conventions of the implemented variant:

* vowels are ``a e i o u``, plus ``y`` when it follows a consonant; every other
  character, upper case included, is a consonant;
* within a step the first matching suffix decides, even if its condition on
  the measure then fails;
* words of one or two characters are returned unchanged;
* step 2 maps ``bli`` to ``ble`` (instead of ``abli`` to ``able``) and also
  maps ``logi`` to ``log``.

The measure *m* of a stem is computed from a consonant/vowel pattern of the
word: ``y`` characters that act as consonants are first marked (a ``y`` at the
start or after a vowel), then every vowel becomes ``v`` and every other
character ``c``; *m* is the number of ``vc`` transitions.  Because the pattern
of a prefix is the prefix of the pattern, one pattern per step serves every
candidate suffix of that step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Step 2 of the algorithm: (suffix, replacement), applied when m(stem) > 0.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"), ("logi", "log"),
]

# Step 3 of the algorithm: (suffix, replacement), applied when m(stem) > 0.
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]

# Step 4 of the algorithm: suffixes removed when m(stem) > 1; "ion" only after s or t.
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def cv_pattern(word: Column) -> Column:
    """Consonant/vowel pattern of ``word``: one ``c`` or ``v`` per character."""
    marked = F.regexp_replace(word, r"(^|[aeiouy])y", "$1Y")
    consonants = F.regexp_replace(marked, r"[^aeiouy]", "c")
    return F.regexp_replace(consonants, r"[aeiouy]", "v")


def _prefix(pattern: Column, length: Column, drop: int) -> Column:
    """Pattern of the word without its last ``drop`` characters."""
    return F.substring(pattern, F.lit(1), length - F.lit(drop))


def _m_gt0(p: Column) -> Column:
    return p.rlike("vc")


def _m_gt1(p: Column) -> Column:
    return p.rlike("vc.*vc")


def _m_eq1(p: Column) -> Column:
    return _m_gt0(p) & ~_m_gt1(p)


def _ends_cvc(word: Column, pattern: Column) -> Column:
    """Ends consonant-vowel-consonant, the last not w, x or y."""
    return pattern.endswith("cvc") & ~F.substring(word, -1, 1).isin("w", "x", "y")


def _doublec(word: Column, pattern: Column) -> Column:
    """Ends in two equal characters that are consonants."""
    return (
        (F.length(word) >= 2)
        & (F.substring(word, -1, 1) == F.substring(word, -2, 1))
        & pattern.endswith("c")
    )


def _left(word: Column, length: Column, drop: int) -> Column:
    return F.substring(word, F.lit(1), length - F.lit(drop))


def _suffix_rules(w: Column, n: Column, p: Column, rules, cond) -> Column:
    """First-match-decides suffix replacement."""
    expr = None
    for suffix, repl in rules:
        drop = len(suffix)
        replaced = F.when(cond(_prefix(p, n, drop)), F.concat(_left(w, n, drop), F.lit(repl))).otherwise(w)
        expr = F.when(w.endswith(suffix), replaced) if expr is None else expr.when(w.endswith(suffix), replaced)
    return expr.otherwise(w)


def _step_builders(col: Callable[[str], Column] = F.col) -> list[Callable[[], tuple]]:
    """The ordered column assignments that carry a word through the algorithm.

    Each entry is one projection of (name, expression) pairs computed from the
    columns before it; the word being stemmed is ``_w``, with its
    length ``_n`` and consonant/vowel pattern ``_p`` recomputed after every
    change, so each step reads them instead of re-deriving them per rule.
    ``col`` finds a column by name.  An entry is built when it is called.
    """
    w, n, p = col("_w"), col("_n"), col("_p")
    steps: list[Callable[[], tuple]] = []

    def with_pattern() -> None:
        steps.append(lambda: ("_n", F.length(w), "_p", cv_pattern(w)))

    with_pattern()
    # Step 1a: plurals.
    steps.append(lambda: ("_w", F.when(w.endswith("sses"), _left(w, n, 2))
                          .when(w.endswith("ies"), _left(w, n, 2))
                          .when(w.endswith("s") & ~w.endswith("ss"), _left(w, n, 1))
                          .otherwise(w)))
    with_pattern()
    # Step 1b: -eed, -ed, -ing.  _cut is the number of characters removed;
    # _fix marks that -ed or -ing went and the stem may need repair.
    steps.append(lambda: ("_cut", F.when(w.endswith("eed"), F.when(_m_gt0(_prefix(p, n, 3)), F.lit(1)).otherwise(F.lit(0)))
                          .when(w.endswith("ed"), F.when(_prefix(p, n, 2).contains("v"), F.lit(2)).otherwise(F.lit(0)))
                          .when(w.endswith("ing"), F.when(_prefix(p, n, 3).contains("v"), F.lit(3)).otherwise(F.lit(0)))
                          .otherwise(F.lit(0))))
    steps.append(lambda: ("_fix", col("_cut") >= 2))
    steps.append(lambda: ("_w", F.substring(w, F.lit(1), n - col("_cut")), "_p", F.substring(p, F.lit(1), n - col("_cut"))))
    steps.append(lambda: ("_n", F.length(w)))

    def repaired() -> Column:
        return (
            F.when(w.endswith("at") | w.endswith("bl") | w.endswith("iz"), F.concat(w, F.lit("e")))
            .when(_doublec(w, p) & ~F.substring(w, -1, 1).isin("l", "s", "z"), _left(w, n, 1))
            .when(_doublec(w, p), w)
            .when(_m_eq1(p) & (n >= 3) & _ends_cvc(w, p), F.concat(w, F.lit("e")))
            .otherwise(w)
        )

    steps.append(lambda: ("_w", F.when(col("_fix"), repaired()).otherwise(w)))
    with_pattern()
    # Step 1c: final y becomes i when the stem has a vowel.
    steps.append(lambda: ("_w", F.when(w.endswith("y") & _prefix(p, n, 1).contains("v"),
                                       F.concat(_left(w, n, 1), F.lit("i"))).otherwise(w)))
    with_pattern()
    # Steps 2 and 3: double and single suffixes, m > 0.
    steps.append(lambda: ("_w", _suffix_rules(w, n, p, STEP2_RULES, _m_gt0)))
    with_pattern()
    steps.append(lambda: ("_w", _suffix_rules(w, n, p, STEP3_RULES, _m_gt0)))
    with_pattern()
    # Step 4: remove a suffix when m > 1; -ion only after s or t.
    def without_suffix() -> Column:
        step4 = None
        for suffix in STEP4_SUFFIXES:
            drop = len(suffix)
            cond = _m_gt1(_prefix(p, n, drop))
            if suffix == "ion":
                cond = cond & F.substring(w, -4, 1).isin("s", "t") & (n >= 4)
            branch = F.when(cond, _left(w, n, drop)).otherwise(w)
            step4 = F.when(w.endswith(suffix), branch) if step4 is None else step4.when(w.endswith(suffix), branch)
        return step4.otherwise(w)

    steps.append(lambda: ("_w", without_suffix()))
    with_pattern()
    # Step 5a: final e; step 5b: ll -> l.  Both measure the word as it was
    # before 5a, so that measure is kept first.
    steps.append(lambda: ("_mgt1", _m_gt1(p)))

    def without_e() -> Column:
        prefix_p, prefix_w = _prefix(p, n, 1), _left(w, n, 1)
        drop_e = w.endswith("e") & (
            _m_gt1(prefix_p) | (_m_eq1(prefix_p) & ~((n >= 4) & _ends_cvc(prefix_w, prefix_p)))
        )
        return F.when(drop_e, prefix_w).otherwise(w)

    steps.append(lambda: ("_w", without_e()))
    steps.append(lambda: ("_w", F.when(w.endswith("ll") & col("_mgt1"), _left(w, F.length(w), 1)).otherwise(w)))
    return steps


_STEP_CACHE: dict[int, list[tuple]] = {}


def _steps() -> list[tuple]:
    """The step expressions, built once per SparkContext (building them is many JVM calls)."""
    from pyspark import SparkContext

    key = id(SparkContext._active_spark_context)
    if key not in _STEP_CACHE:
        _STEP_CACHE.clear()
        _STEP_CACHE[key] = [build() for build in _step_builders()]
    return _STEP_CACHE[key]


def stem_terms(df: DataFrame, term_col: str = "term", stem_col: str = "stem") -> DataFrame:
    """Add ``stem_col`` holding the Porter stem of ``term_col``.

    Each step is its own projection; Spark keeps them apart because every step
    references the previous word several times.  Apply this to distinct terms.
    """
    out = df.withColumn("_w", F.col(term_col))
    for step in _steps():
        out = out.withColumns(dict(zip(step[0::2], step[1::2])))
    src = F.col(term_col)
    # Words of one or two characters are left alone.
    out = out.withColumn(stem_col, F.when(F.length(src) <= 2, src).otherwise(F.col("_w")))
    return out.drop("_w", "_n", "_p", "_cut", "_fix", "_mgt1")


STATE = ("_w", "_n", "_p", "_cut", "_fix", "_mgt1")


def drop_by_stem(tokens: Column, stems: list[str]) -> Column:
    """Remove the tokens whose Porter stem is one of ``stems`` (a bounded list), within each row.

    Every step goes over the whole array and hands its results to the next one,
    so the expression stays small.  It needs no table of distinct terms and thus
    no job of its own, which suits single documents and streams; for whole
    corpora stemming distinct terms once costs far less.
    """
    first = {"_n": F.lit(0), "_p": F.lit(""), "_cut": F.lit(0), "_fix": F.lit(False), "_mgt1": F.lit(False)}
    state = F.transform(tokens, lambda t: F.struct(t.alias("_t"), t.alias("_w"), *(value.alias(name) for name, value in first.items())))

    def step(i: int) -> Callable[[Column], Column]:
        def apply(s: Column) -> Column:
            changes = _step_builders(s.getField)[i]()
            new = dict(zip(changes[0::2], changes[1::2], strict=True))
            return F.struct(s["_t"].alias("_t"), *(new.get(name, s[name]).alias(name) for name in STATE))

        return apply

    for i in range(len(_steps())):
        state = F.transform(state, step(i))
    kept = F.filter(state, lambda s: ~F.when(F.length(s["_t"]) <= 2, s["_t"]).otherwise(s["_w"]).isin(stems))
    return F.transform(kept, lambda s: s["_t"])
