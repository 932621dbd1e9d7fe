"""Graph-pattern algebra over bindings DataFrames.

A *bindings* DataFrame has one column per variable, each a term struct
``(value, kind, datatype, lang)``; NULL means unbound.  Solution sequences
are bags: nothing here removes duplicates unless asked to.

Every operator is a plain DataFrame transformation, so Catalyst pushes the
constant positions of a triple pattern into the Parquet scan and picks the
join strategy (broadcast, shuffled hash or sort-merge) at run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleflow.terms import BNODE, IRI, LITERAL, expand, iri_term, object_term, subject_term


@dataclass(frozen=True)
class Var:
    """A query variable."""
    name: str


@dataclass(frozen=True)
class Literal:
    """A constant literal in a pattern's object position."""
    lexical: str
    datatype: str = ""
    lang: str = ""


def var(name: str) -> Var:
    return Var(name)


def _const_iri(value: str) -> str:
    return expand(value)


def match(graph: DataFrame, s, p, o) -> DataFrame:
    """Triple pattern: constants filter, variables become term columns.

    A repeated variable means equal terms, so ``?x ex:knows ?x`` only
    matches an object that is the same IRI or blank node as the subject.
    """
    conditions: list[Column] = []
    positions = {"s": s, "p": p, "o": o}
    for col_name in ("s", "p"):
        term = positions[col_name]
        if not isinstance(term, Var):
            conditions.append(F.col(col_name) == _const_iri(term))
    if isinstance(o, Literal):
        lang = o.lang.lower()
        conditions += [F.col("o") == o.lexical, F.col("o_kind") == LITERAL,
                       F.col("o_lang") == lang]
        if not lang:
            # A tagged literal is identified by its tag; sources differ on whether
            # they also store rdf:langString as its datatype.
            conditions.append(F.col("o_datatype") == o.datatype)
    elif not isinstance(o, Var):
        iri = _const_iri(o)
        kind = BNODE if iri.startswith("_:") else IRI
        conditions += [F.col("o") == iri, F.col("o_kind") == kind]

    seen: dict[str, str] = {}
    for col_name in ("s", "p", "o"):
        term = positions[col_name]
        if not isinstance(term, Var):
            continue
        if term.name in seen:
            first = seen[term.name]
            conditions.append(F.col(first) == F.col(col_name))
            if "o" in (first, col_name):
                conditions.append(F.col("o_kind") != LITERAL)
        else:
            seen[term.name] = col_name

    filtered = graph.filter(reduce(lambda a, b: a & b, conditions)) if conditions else graph
    columns = []
    for name, col_name in seen.items():
        term = object_term() if col_name == "o" else subject_term(F.col(col_name))
        columns.append(term.alias(name))
    if not columns:
        return filtered.select(F.lit(True).alias("_match")).limit(1)
    return filtered.select(*columns)


def variables(b: DataFrame) -> list[str]:
    return [c for c in b.columns if not c.startswith("_")]


def shared(a: DataFrame, b: DataFrame) -> list[str]:
    right = set(variables(b))
    return [c for c in variables(a) if c in right]


def join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Inner join on the shared variables, keeping multiplicity.

    Both sides bind their shared variables (a triple pattern always does),
    so equality on the term structs is exact.
    """
    keys = shared(a, b)
    if not keys:
        raise ValueError("patterns share no variable; theta_join takes any condition")
    return a.join(b, on=keys, how="inner")


def theta_join(a: DataFrame, b: DataFrame, condition: Column) -> DataFrame:
    """Inner join on any condition over both sides, such as a range; shared variables need not be equal."""
    return a.join(b, condition, "inner")


def _unbound(df: DataFrame, keys: list[str]) -> list[str]:
    """Which of ``keys`` may be unbound in ``df``; a pattern's own variables never are."""
    return [k for k in keys if df.schema[k].nullable]


def _by_bound(df: DataFrame, keys: list[str]):
    """``df`` split by which of its variables are bound: (unbound ones, rows)."""
    loose = _unbound(df, keys)
    for mask in range(1 << len(loose)):
        missing = [k for i, k in enumerate(loose) if not mask >> i & 1]
        tests = [F.col(k).isNull() if k in missing else F.col(k).isNotNull() for k in loose]
        yield missing, df.where(reduce(lambda x, y: x & y, tests, F.lit(True)))


def match_all(graph: DataFrame, patterns) -> DataFrame:
    """Basic graph pattern: the triple patterns joined in the order given."""
    frames = [match(graph, *pattern) for pattern in patterns]
    return reduce(join, frames)


def optional(a: DataFrame, b: DataFrame, condition=None) -> DataFrame:
    """OPTIONAL: left outer join; a filter inside the optional part joins as a condition.

    ``condition`` is either a Column over the right side's variables only (it
    is applied to the right side before the join) or a callable
    ``(left, right) -> Column`` over both aliased sides.
    """
    keys = shared(a, b)
    if condition is None or isinstance(condition, Column):
        right = b if condition is None else b.filter(condition)
        return a.join(right, on=keys, how="left")
    left, right = a.alias("_l"), b.alias("_r")
    on = reduce(lambda x, y: x & y, [left[k] == right[k] for k in keys], F.lit(True))
    on = on & condition(left, right)
    extra = [right[c] for c in variables(b) if c not in keys]
    return left.join(right, on=on, how="left").select(
        *[left[c] for c in a.columns], *extra)


def exists(a: DataFrame, b: DataFrame) -> DataFrame:
    """FILTER EXISTS: semi join on the shared variables."""
    return a.join(b.select(*shared(a, b)), on=shared(a, b), how="left_semi")


def not_exists(a: DataFrame, b: DataFrame) -> DataFrame:
    """FILTER NOT EXISTS: anti join on the shared variables."""
    return a.join(b.select(*shared(a, b)), on=shared(a, b), how="left_anti")


def minus(a: DataFrame, b: DataFrame) -> DataFrame:
    """MINUS: drop solutions compatible with a right solution sharing a bound variable.

    With no shared variable MINUS removes nothing (unlike NOT EXISTS).
    """
    keys = shared(a, b)
    right = list(_by_bound(b.select(*keys), keys)) if keys else []
    if all(not missing for missing, _ in right) and not _unbound(a, keys):
        return a.join(b.select(*keys).distinct(), on=keys, how="left_anti") if keys else a
    parts = []
    for missing, left in _by_bound(a, keys):
        for absent, rows in right:
            both = [k for k in keys if k not in missing and k not in absent]
            if both:
                left = left.join(rows.select(*both).distinct(), on=both, how="left_anti")
        parts.append(left.select(*a.columns))
    return reduce(DataFrame.union, parts)


def union(*frames: DataFrame) -> DataFrame:
    """UNION: bag union; a variable missing from a branch is unbound there."""
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), frames)


def compatible_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join where a shared variable that is unbound on either side matches any value.

    Both sides are split by which shared variables they bind; each pair of parts
    is an equi-join on the variables bound in both, and a joined row takes the
    bound value.  Parts that bind none in common pair every row with every
    other: that product is the defined result.
    """
    keys = shared(a, b)
    own = [c for c in b.columns if c not in keys]
    parts = []
    for missing, left in _by_bound(a, keys):
        for absent, right in _by_bound(b, keys):
            both = [k for k in keys if k not in missing and k not in absent]
            right = right.drop(*(k for k in absent if k not in missing))
            left_part = left.drop(*missing)
            joined = left_part.join(right, on=both, how="inner") if both else left_part.crossJoin(right)
            parts.append(joined.select(*a.columns, *own))
    return union(*parts)


def values(b: DataFrame, rows: list[tuple], columns: list[str]) -> DataFrame:
    """VALUES: keep solutions compatible with an inline row; None is UNDEF.

    ``b`` holds plain columns named in ``columns``.  Inline rows are grouped
    by which columns they bind; each group is a broadcast equi-join (its size
    is the literal table's), and the groups' results are unioned.
    """
    spark = b.sparkSession
    groups: dict[tuple, list[tuple]] = {}
    for row in rows:
        pattern = tuple(v is not None for v in row)
        groups.setdefault(pattern, []).append(tuple(v for v in row if v is not None))
    parts = []
    for pattern, group_rows in groups.items():
        if not any(pattern):  # such a row binds nothing, so every solution is compatible with it
            parts += [b] * len(group_rows)
            continue
        bound = [c for c, is_bound in zip(columns, pattern) if is_bound]
        inline = spark.createDataFrame(group_rows, ", ".join(f"`{c}` string" for c in bound))
        parts.append(b.join(F.broadcast(inline), on=bound, how="inner"))
    return union(*parts)


def construct(b: DataFrame, templates: list[tuple]) -> DataFrame:
    """CONSTRUCT: instantiate triple templates per solution into a distinct graph.

    Template positions are variable names (``Var``) or constant IRIs.  A
    template whose terms are unbound, whose subject is a literal or whose
    predicate is not an IRI is skipped.
    """
    def term(x):
        if isinstance(x, Var):
            return F.col(x.name)
        return iri_term(expand(x))

    triples = []
    for s, p, o in templates:
        st, pt, ot = term(s), term(p), term(o)
        ok = (st.isNotNull() & pt.isNotNull() & ot.isNotNull()
              & (st["kind"] != LITERAL) & (pt["kind"] == IRI))
        triples.append(b.filter(ok).select(
            st["value"].alias("s"), pt["value"].alias("p"), ot["value"].alias("o"),
            ot["kind"].alias("o_kind"), ot["datatype"].alias("o_datatype"),
            ot["lang"].alias("o_lang")))
    return reduce(DataFrame.unionByName, triples).distinct()


def ask(b: DataFrame) -> DataFrame:
    """ASK: one row, whether any solution exists (stops at the first one)."""
    return b.limit(1).agg((F.count(F.lit(1)) > 0).alias("answer"))


def project(b: DataFrame, *names: str, **renames: str) -> DataFrame:
    """SELECT: keep (and optionally rename) variables; duplicates stay."""
    cols = [F.col(n) for n in names] + [F.col(src).alias(dst) for dst, src in renames.items()]
    return b.select(*cols)
