"""Reference SQL (DuckDB dialect) of the Porter stemmer and of the stem-aware stop filter.

The statements are built from the same rule tables as the Spark stemmer in
``topicforge.functions.stemming``, one common table expression per step, and
are used by the reference SQL of the jobs that depend on stems.
"""

from __future__ import annotations

from topicforge.functions.stemming import STEP2_RULES, STEP3_RULES, STEP4_SUFFIXES

_CV = (
    "regexp_replace(regexp_replace(regexp_replace(w, '(^|[aeiouy])y', '\\1Y', 'g'), "
    "'[^aeiouy]', 'c', 'g'), '[aeiouy]', 'v', 'g')"
)


def _pre(d: int) -> str:
    return f"substring(p, 1, greatest(n - {d}, 0))"


def _left(d: int, word: str = "w", length: str = "n") -> str:
    return f"substring({word}, 1, greatest({length} - {d}, 0))"


def _gt0(x: str) -> str:
    return f"regexp_matches({x}, 'vc')"


def _gt1(x: str) -> str:
    return f"regexp_matches({x}, 'vc.*vc')"


def _eq1(x: str) -> str:
    return f"({_gt0(x)} AND NOT {_gt1(x)})"


def _cvc(word: str, pattern: str, length: str) -> str:
    return f"(suffix({pattern}, 'cvc') AND substring({word}, {length}, 1) NOT IN ('w', 'x', 'y'))"


DOUBLEC = "(n >= 2 AND substring(w, n, 1) = substring(w, n - 1, 1) AND suffix(p, 'c'))"


def _rules(rules, cond) -> str:
    parts = [f"WHEN suffix(w, '{s}') THEN CASE WHEN {cond(_pre(len(s)))} THEN {_left(len(s))} || '{r}' ELSE w END"
             for s, r in rules]
    return "CASE " + " ".join(parts) + " ELSE w END"


def _step4() -> str:
    parts = []
    for s in STEP4_SUFFIXES:
        cond = _gt1(_pre(len(s)))
        if s == "ion":
            cond += " AND n >= 4 AND substring(w, n - 3, 1) IN ('s', 't')"
        parts.append(f"WHEN suffix(w, '{s}') THEN CASE WHEN {cond} THEN {_left(len(s))} ELSE w END")
    return "CASE " + " ".join(parts) + " ELSE w END"


def stem_ctes(source: str, out: str = "stems") -> str:
    """CTE text (no leading WITH) stemming ``source``(term) into ``out``(term, stem)."""
    steps = [
        # 1a
        "CASE WHEN suffix(w, 'sses') OR suffix(w, 'ies') THEN " + _left(2)
        + " WHEN suffix(w, 's') AND NOT suffix(w, 'ss') THEN " + _left(1) + " ELSE w END",
        # 1b: strip
        "CASE WHEN suffix(w, 'eed') THEN CASE WHEN " + _gt0(_pre(3)) + " THEN " + _left(1) + " ELSE w END"
        " WHEN suffix(w, 'ed') AND contains(" + _pre(2) + ", 'v') THEN " + _left(2) + " || '\u0001'"
        " WHEN suffix(w, 'ing') AND contains(" + _pre(3) + ", 'v') THEN " + _left(3) + " || '\u0001'"
        " ELSE w END",
    ]
    ctes = [f"{out}_0 AS (SELECT term, term AS w FROM {source})"]
    prev = f"{out}_0"

    def add(expr: str) -> None:
        nonlocal prev
        name = f"{out}_{len(ctes)}"
        ctes.append(
            f"{name} AS (SELECT term, {expr} AS w FROM (SELECT term, w, length(w) AS n, {_CV} AS p FROM {prev}))"
        )
        prev = name

    add(steps[0])
    add(steps[1])
    # 1b: repair stems marked with \u0001 (the marker is removed first).
    repair = (
        "CASE WHEN NOT suffix(w0, '\u0001') THEN w0 ELSE ("
        "CASE WHEN suffix(w, 'at') OR suffix(w, 'bl') OR suffix(w, 'iz') THEN w || 'e'"
        f" WHEN {DOUBLEC} AND substring(w, n, 1) NOT IN ('l', 's', 'z') THEN {_left(1)}"
        f" WHEN {DOUBLEC} THEN w"
        f" WHEN {_eq1('p')} AND {_cvc('w', 'p', 'n')} THEN w || 'e'"
        " ELSE w END) END"
    )
    name = f"{out}_{len(ctes)}"
    ctes.append(
        f"{name} AS (SELECT term, {repair} AS w FROM (SELECT term, w0, w, length(w) AS n, {_CV} AS p FROM "
        f"(SELECT term, w AS w0, replace(w, '\u0001', '') AS w FROM {prev})))"
    )
    prev = name
    add(f"CASE WHEN suffix(w, 'y') AND contains({_pre(1)}, 'v') THEN {_left(1)} || 'i' ELSE w END")
    add(_rules(STEP2_RULES, _gt0))
    add(_rules(STEP3_RULES, _gt0))
    add(_step4())
    drop_e = (
        f"suffix(w, 'e') AND ({_gt1(_pre(1))} OR ({_eq1(_pre(1))} AND NOT "
        f"(n >= 4 AND {_cvc(_left(1), _pre(1), 'n - 1')})))"
    )
    after_a = f"CASE WHEN {drop_e} THEN {_left(1)} ELSE w END"
    add(f"CASE WHEN suffix({after_a}, 'll') AND {_gt1('p')} THEN {_left(1, after_a, f'length({after_a})')} ELSE {after_a} END")
    ctes.append(f"{out} AS (SELECT term, CASE WHEN length(term) <= 2 THEN term ELSE w END AS stem FROM {prev})")
    return ",\n".join(ctes)
