"""Questions asked of the graph, written with the pattern algebra.

Each job reads the graph under ``root`` and returns a lazy DataFrame of
plain columns.  Joins, optional parts, negation, unions, inline tables,
property paths, aggregates with SPARQL error semantics, typed comparisons
and ordering are all expressed as DataFrame operations, so Catalyst pushes
each pattern's predicate into the Parquet scan and AQE picks join strategies.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripleflow.functions import lexical as lx
from tripleflow.functions.exact import exact_ceil, exact_product, exact_round, exact_sum, number_parts, plain_text
from tripleflow.functions.scalar import (fn_regex, fn_str, fn_strlang, fn_struuid,
                                         fn_uuid_iri)
from tripleflow.operators import patterns as P
from tripleflow.operators import paths
from tripleflow.operators.ordering import top_k_per_group, with_position
from tripleflow.operators.patterns import Literal, Var
from tripleflow.operators.profile import labels, with_labels
from tripleflow.plans.graph_sql import graph_sql
from tripleflow.session import distinct_rows
from tripleflow.terms import (EX, IRI, LITERAL, RDF_TYPE, RDFS_LABEL, RDFS_SUBCLASSOF,
                              SKOS_BROADER, SKOS_CONCEPT, load_graph)

u, b, i, x, c, d, e, m, p, o = (Var(n) for n in "u b i x c d e m p o".split())


def _v(name: str):
    return F.col(name)["value"]


def purchases(graph: DataFrame) -> DataFrame:
    """Purchases: IRIs typed ex:Purchase, as variable ``u``."""
    return P.match(graph, u, RDF_TYPE, EX + "Purchase").filter(F.col("u")["kind"] == IRI)


def instances(graph: DataFrame, cls: str, name: str, iri_only: bool = False) -> DataFrame:
    df = P.match(graph, Var(name), RDF_TYPE, cls)
    return df.filter(F.col(name)["kind"] == IRI) if iri_only else df


# -- basic graph patterns, optional parts and negation -------------------------------

def employees_in_sales(spark: SparkSession, root: str) -> DataFrame:
    """Employees of the department labelled 'Sales'@en."""
    g = load_graph(spark, root)
    sol = P.match_all(g, [(e, RDF_TYPE, EX + "Employee"), (e, EX + "memberOf", d),
                          (d, RDFS_LABEL, Literal("Sales", lang="en"))])
    return sol.select(_v("e").alias("employee"), _v("d").alias("dept"))


EMPLOYEES_IN_SALES_SQL = graph_sql("""
SELECT t.s AS employee, m.o AS dept
FROM g t JOIN g m ON m.s = t.s AND m.p = 'http://kg.example.org/def/memberOf'
JOIN g l ON l.s = m.o AND l.p = 'http://www.w3.org/2000/01/rdf-schema#label'
 AND l.o = 'Sales' AND l.o_kind = 'literal' AND l.o_lang = 'en'
WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND t.o = 'http://kg.example.org/def/Employee' AND t.o_kind = 'iri'
  AND m.o_kind <> 'literal'
""")


def optional_emails(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with its e-mails in one domain, or NULL; the filter is inside OPTIONAL."""
    g = load_graph(spark, root)
    customers = instances(g, EX + "Customer", "c")
    mails = P.match(g, c, EX + "email", m)
    sol = P.optional(customers, mails,
                     F.lower(F.col("m")["value"]).contains("@mail.example.com"))
    return sol.select(_v("c").alias("customer"), _v("m").alias("email"))


OPTIONAL_EMAILS_SQL = graph_sql("""
SELECT t.s AS customer, m.o AS email
FROM g t LEFT JOIN g m ON m.s = t.s AND m.p = 'http://kg.example.org/def/email'
  AND contains(lower(m.o), '@mail.example.com')
WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND t.o = 'http://kg.example.org/def/Customer' AND t.o_kind = 'iri'
""")


def _customers_and_buyers(g: DataFrame):
    customers = instances(g, EX + "Customer", "c", iri_only=True)
    buyers = P.match(g, u, EX + "buyer", c).filter(F.col("c")["kind"] == IRI)
    return customers, buyers


def customers_without_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Customers that are the buyer of no purchase (anti join)."""
    customers, buyers = _customers_and_buyers(load_graph(spark, root))
    return P.not_exists(customers, buyers).select(_v("c").alias("customer"))


def buyers_with_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Customers that are the buyer of at least one purchase, each once (semi join)."""
    customers, buyers = _customers_and_buyers(load_graph(spark, root))
    return P.exists(customers, buyers).select(_v("c").alias("customer"))


_CUSTOMER_SQL = """
SELECT DISTINCT s AS customer FROM g
WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND o = 'http://kg.example.org/def/Customer' AND o_kind = 'iri' AND NOT starts_with(s, '_:')
  AND s {op} (SELECT o FROM g WHERE p = 'http://kg.example.org/def/buyer' AND o_kind = 'iri')
"""
CUSTOMERS_WITHOUT_PURCHASES_SQL = graph_sql(_CUSTOMER_SQL.format(op="NOT IN"))
BUYERS_WITH_PURCHASES_SQL = graph_sql(_CUSTOMER_SQL.format(op="IN"))


def minus_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Products minus those with a French label (MINUS on the shared variable)."""
    g = load_graph(spark, root)
    products = instances(g, EX + "Product", "x")
    french = P.match(g, x, RDFS_LABEL, Var("l")).filter(F.lower(F.col("l")["lang"]) == "fr")
    return P.minus(products, french).select(_v("x").alias("product"))


MINUS_LABELLED_SQL = graph_sql("""
SELECT s AS product FROM g
WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND o = 'http://kg.example.org/def/Product' AND o_kind = 'iri'
  AND s NOT IN (SELECT s FROM labels WHERE label_lang = 'fr')
""")


def self_knows(spark: SparkSession, root: str) -> DataFrame:
    """Persons who know themselves: a repeated variable in one pattern."""
    g = load_graph(spark, root)
    return P.match(g, x, EX + "knows", x).select(_v("x").alias("x"))


SELF_KNOWS_SQL = graph_sql("""
SELECT s AS x FROM g WHERE p = 'http://kg.example.org/def/knows'
  AND o = s AND o_kind IN ('iri', 'bnode')
""")


def person_names(spark: SparkSession, root: str) -> DataFrame:
    """Persons that are labelled and typed Person, one row per solution (bag)."""
    g = load_graph(spark, root)
    sol = P.match_all(g, [(Var("person"), RDFS_LABEL, Var("name")),
                          (Var("person"), RDF_TYPE, EX + "Person")])
    return P.project(sol, "person").select(_v("person").alias("person"))


PERSON_NAMES_SQL = graph_sql("""
SELECT l.s AS person FROM labels l JOIN g t ON t.s = l.s
WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND t.o = 'http://kg.example.org/def/Person' AND t.o_kind = 'iri'
""")


def union_affiliations(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of employers and department memberships; a missing variable is unbound."""
    g = load_graph(spark, root)
    works = P.match(g, Var("person"), EX + "worksFor", Var("org"))
    member = P.match(g, Var("person"), EX + "memberOf", Var("dept"))
    sol = P.union(works, member)
    return sol.select(_v("person").alias("person"), _v("org").alias("org"),
                      _v("dept").alias("dept"))


UNION_AFFILIATIONS_SQL = graph_sql("""
SELECT s AS person, o AS org, NULL AS dept FROM g WHERE p = 'http://kg.example.org/def/worksFor'
UNION ALL
SELECT s AS person, NULL AS org, o AS dept FROM g WHERE p = 'http://kg.example.org/def/memberOf'
""")


def compatible_affiliations(spark: SparkSession, root: str) -> DataFrame:
    """Employees with optional employer joined to hub organisations' cities.

    An employee without an employer is compatible with every right row.
    """
    g = load_graph(spark, root)
    left = P.optional(instances(g, EX + "Employee", "p"),
                      P.match(g, p, EX + "worksFor", Var("org")))
    right = (P.match(g, Var("org"), EX + "locatedIn", Var("city"))
             .filter(F.col("org")["value"].startswith("http://kg.example.org/id/org/hub-")))
    sol = P.compatible_join(left, right)
    return sol.select(_v("p").alias("person"), _v("org").alias("org"), _v("city").alias("city"))


COMPATIBLE_AFFILIATIONS_SQL = graph_sql("""
, lft AS (
  SELECT t.s AS person, w.o AS org, w.o_kind AS org_kind FROM g t
  LEFT JOIN g w ON w.s = t.s AND w.p = 'http://kg.example.org/def/worksFor'
  WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
    AND t.o = 'http://kg.example.org/def/Employee' AND t.o_kind = 'iri'),
rgt AS (
  SELECT s AS org, o AS city FROM g WHERE p = 'http://kg.example.org/def/locatedIn'
    AND starts_with(s, 'http://kg.example.org/id/org/hub-'))
SELECT l.person, r.org, r.city FROM lft l JOIN rgt r ON l.org = r.org AND l.org_kind = 'iri'
UNION ALL
SELECT l.person, r.org, r.city FROM lft l, rgt r WHERE l.org IS NULL
""")


# -- inline tables, subqueries, construct, ask --------------------------------------

def values_channels(spark: SparkSession, root: str) -> DataFrame:
    """Purchases restricted to inline (channel, status) rows; UNDEF status matches any."""
    g = load_graph(spark, root)
    sol = P.match_all(g, [(u, RDF_TYPE, EX + "Purchase"), (u, EX + "channel", Var("ch")),
                          (u, EX + "status", Var("st"))]).filter(F.col("u")["kind"] == IRI)
    flat = sol.select(_v("u").alias("purchase"), _v("ch").alias("channel"),
                      _v("st").alias("status"))
    return P.values(flat, [("web", None), ("store", "paid")], ["channel", "status"]).select(
        "purchase", "channel", "status")


VALUES_CHANNELS_SQL = graph_sql("""
SELECT t.s AS purchase, ch.o AS channel, st.o AS status FROM g t
JOIN g ch ON ch.s = t.s AND ch.p = 'http://kg.example.org/def/channel'
JOIN g st ON st.s = t.s AND st.p = 'http://kg.example.org/def/status'
JOIN (VALUES ('web', NULL), ('store', 'paid')) v(vc, vs)
  ON ch.o = v.vc AND (v.vs IS NULL OR st.o = v.vs)
WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND t.o = 'http://kg.example.org/def/Purchase' AND t.o_kind = 'iri'
  AND NOT starts_with(t.s, '_:')
""")


def subquery_top_buyers(spark: SparkSession, root: str) -> DataFrame:
    """The ten buyers with most purchases (a nested selection) joined with their labels."""
    g = load_graph(spark, root)
    bought = P.join(purchases(g), P.match(g, u, EX + "buyer", b))
    inner = (bought.groupBy(_v("b").alias("buyer"))
             .agg(F.count_distinct(_v("u")).alias("purchases"))
             .orderBy(F.col("purchases").desc(), F.col("buyer").asc()).limit(10))
    return with_labels(inner, "buyer", g).select("buyer", "purchases", "label", "label_lang")


SUBQUERY_TOP_BUYERS_SQL = graph_sql("""
, inner_q AS (
  SELECT bb.o AS buyer, COUNT(DISTINCT t.s) AS purchases FROM g t
  JOIN g bb ON bb.s = t.s AND bb.p = 'http://kg.example.org/def/buyer'
  WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
    AND t.o = 'http://kg.example.org/def/Purchase' AND t.o_kind = 'iri'
    AND NOT starts_with(t.s, '_:')
  GROUP BY bb.o ORDER BY purchases DESC, buyer LIMIT 10)
SELECT q.buyer, q.purchases, l.label, l.label_lang FROM inner_q q LEFT JOIN labels l ON l.s = q.buyer
""")


def construct_purchased_edges(spark: SparkSession, root: str) -> DataFrame:
    """A new graph of (buyer, ex:purchased, item) edges built from purchases."""
    g = load_graph(spark, root)
    sol = P.join(P.join(purchases(g), P.match(g, u, EX + "buyer", b)),
                 P.match(g, u, EX + "item", i))
    built = P.construct(sol, [(b, EX + "purchased", i)])
    return built.withColumn("o_datatype", F.lit("")).withColumn("o_lang", F.lit("")).distinct()


CONSTRUCT_PURCHASED_EDGES_SQL = graph_sql("""
SELECT DISTINCT bb.o AS s, 'http://kg.example.org/def/purchased' AS p, it.o AS o,
       it.o_kind AS o_kind, '' AS o_datatype, '' AS o_lang
FROM g t
JOIN g bb ON bb.s = t.s AND bb.p = 'http://kg.example.org/def/buyer'
JOIN g it ON it.s = t.s AND it.p = 'http://kg.example.org/def/item'
WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND t.o = 'http://kg.example.org/def/Purchase' AND t.o_kind = 'iri'
  AND NOT starts_with(t.s, '_:') AND bb.o_kind <> 'literal'
""")


def _quantities(g: DataFrame) -> DataFrame:
    return P.join(purchases(g), P.match(g, u, EX + "quantity", Var("q"))).withColumn(
        "qv", lx.number_key(lx.integer_text(F.col("q")["value"], F.col("q")["datatype"]), F.lit(lx.XSD_INTEGER)))


def ask_bulk_order(spark: SparkSession, root: str) -> DataFrame:
    """Whether any purchase has an integer quantity of at least 100."""
    sol = _quantities(load_graph(spark, root)).filter(F.col("qv") >= lx.number_key(F.lit("100"), F.lit(lx.XSD_INTEGER)))
    return P.ask(sol)


_INT_SQL = ("CASE WHEN {t}.o_datatype = 'http://www.w3.org/2001/XMLSchema#integer' "
            "AND regexp_full_match(trim({t}.o), '[+-]?[0-9]+') "
            "THEN TRY_CAST(trim({t}.o) AS DECIMAL(38,0)) END")
_DEC_SQL = ("CASE WHEN {t}.o_datatype = 'http://www.w3.org/2001/XMLSchema#decimal' "
            "AND regexp_full_match(trim({t}.o), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            "THEN TRY_CAST(trim({t}.o) AS DECIMAL(38,12)) END")
_PURCHASE_SQL = """
purch AS (SELECT s FROM g WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND o = 'http://kg.example.org/def/Purchase' AND o_kind = 'iri' AND NOT starts_with(s, '_:'))
"""

ASK_BULK_ORDER_SQL = graph_sql(f"""
, {_PURCHASE_SQL}
SELECT COUNT(*) > 0 AS answer FROM purch JOIN g q ON q.s = purch.s
  AND q.p = 'http://kg.example.org/def/quantity'
WHERE {_INT_SQL.format(t='q')} >= 100
""")


def large_quantity_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose integer quantity exceeds five; ill-typed quantities drop the row."""
    sol = _quantities(load_graph(spark, root)).filter(F.col("qv") > lx.number_key(F.lit("5"), F.lit(lx.XSD_INTEGER)))
    return sol.select(_v("u").alias("purchase"), F.trim(_v("q")).try_cast("bigint").alias("quantity_value"))


LARGE_QUANTITY_PURCHASES_SQL = graph_sql(f"""
, {_PURCHASE_SQL}
SELECT purch.s AS purchase, CAST({_INT_SQL.format(t='q')} AS BIGINT) AS quantity_value
FROM purch JOIN g q ON q.s = purch.s AND q.p = 'http://kg.example.org/def/quantity'
WHERE {_INT_SQL.format(t='q')} > 5
""")


def distinct_buyer_items(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (buyer, item) pairs over all purchases."""
    g = load_graph(spark, root)
    sol = P.join(P.join(purchases(g), P.match(g, u, EX + "buyer", b)),
                 P.match(g, u, EX + "item", i))
    return sol.select(_v("b").alias("buyer"), _v("i").alias("item")).distinct()


DISTINCT_BUYER_ITEMS_SQL = graph_sql(f"""
, {_PURCHASE_SQL}
SELECT DISTINCT bb.o AS buyer, it.o AS item FROM purch
JOIN g bb ON bb.s = purch.s AND bb.p = 'http://kg.example.org/def/buyer'
JOIN g it ON it.s = purch.s AND it.p = 'http://kg.example.org/def/item'
""")


# -- computed values -------------------------------------------------------------------

def _line_totals(g: DataFrame) -> DataFrame:
    sol = P.join(P.join(purchases(g), P.match(g, u, EX + "quantity", Var("q"))),
                 P.match(g, u, EX + "unitPrice", Var("up")))
    exact = exact_product(lx.integer_text(F.col("q")["value"], F.col("q")["datatype"]),
                          lx.decimal_text(F.col("up")["value"], F.col("up")["datatype"]))
    return sol.select(_v("u").alias("purchase"), _v("q").alias("quantity"),
                      _v("up").alias("unit_price"), exact.alias("exact"),
                      exact.try_cast(DecimalType(38, 2)).alias("total"))


def purchase_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Quantity times unit price per purchase; an ill-typed input leaves total NULL."""
    return _line_totals(load_graph(spark, root)).drop("exact")


_TOTALS_SQL = f"""
, {_PURCHASE_SQL}
, tot AS (
  SELECT purch.s AS purchase, q.o AS quantity, up.o AS unit_price,
         CAST({_INT_SQL.format(t='q')} * {_DEC_SQL.format(t='up')} AS DECIMAL(38,2)) AS total,
         CAST({_INT_SQL.format(t='q')} AS DECIMAL(16,0)) * CAST({_DEC_SQL.format(t='up')} AS DECIMAL(21,9)) AS exact
  FROM purch JOIN g q ON q.s = purch.s AND q.p = 'http://kg.example.org/def/quantity'
  JOIN g up ON up.s = purch.s AND up.p = 'http://kg.example.org/def/unitPrice')
"""
PURCHASE_LINE_TOTALS_SQL = graph_sql(_TOTALS_SQL + "SELECT purchase, quantity, unit_price, total FROM tot")


def purchase_totals_rounded(spark: SparkSession, root: str) -> DataFrame:
    """Line totals with ROUND (halves up), CEIL, FLOOR and ABS."""
    t = _line_totals(load_graph(spark, root))
    exact = number_parts(F.col("exact"))
    return t.select("purchase", "quantity", "unit_price", "total", exact_round(exact).alias("rounded"),
                    exact_ceil(exact).alias("ceil"), exact["whole"].alias("floor"), F.abs("total").alias("abs"))


PURCHASE_TOTALS_ROUNDED_SQL = graph_sql(_TOTALS_SQL + """
SELECT purchase, quantity, unit_price, total,
       CAST(floor(exact + 0.5) AS DECIMAL(38,0)) AS rounded,
       CAST(ceil(exact) AS DECIMAL(38,0)) AS ceil,
       CAST(floor(exact) AS DECIMAL(38,0)) AS floor,
       CAST(abs(exact) AS DECIMAL(38,2)) AS abs
FROM tot
""")


def price_band_join(spark: SparkSession, root: str) -> DataFrame:
    """Range join of product prices with an inline table of price bands."""
    g = load_graph(spark, root)
    sol = P.join(instances(g, EX + "Product", "x", iri_only=True),
                 P.match(g, x, EX + "price", Var("pr")))
    priced = sol.select(_v("x").alias("product"), _v("pr").alias("price"),
                        lx.number_key(lx.decimal_text(F.col("pr")["value"], F.col("pr")["datatype"]), F.lit(lx.XSD_DECIMAL)).alias("v"))
    # The band table is three literal rows.
    bands = spark.createDataFrame([("low", "0", "10"), ("mid", "10", "100"), ("high", "100", None)],
                                  "band string, lo string, hi string")
    lo, hi = (lx.number_key(bands[limit], F.lit(lx.XSD_DECIMAL)) for limit in ("lo", "hi"))
    cond = (priced["v"] >= lo) & (bands["hi"].isNull() | (priced["v"] < hi))
    return P.theta_join(priced, F.broadcast(bands), cond).select("product", "price", "band")


PRICE_BAND_JOIN_SQL = graph_sql(f"""
, pr AS (
  SELECT t.s AS product, pr.o AS price, {_DEC_SQL.format(t='pr')} AS v FROM g t
  JOIN g pr ON pr.s = t.s AND pr.p = 'http://kg.example.org/def/price'
  WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
    AND t.o = 'http://kg.example.org/def/Product' AND t.o_kind = 'iri' AND NOT starts_with(t.s, '_:'))
SELECT product, price, CASE WHEN v < 10 THEN 'low' WHEN v < 100 THEN 'mid' ELSE 'high' END AS band
FROM pr WHERE v >= 0
""")


def object_string_forms(spark: SparkSession, root: str) -> DataFrame:
    """STR() of the objects of address, homepage and employer triples (NULL for blank nodes)."""
    g = load_graph(spark, root)
    sol = g.filter(F.col("p").isin(EX + "address", EX + "homepage", EX + "worksFor"))
    return sol.select("s", "p", "o", "o_kind",
                      fn_str(F.struct(F.col("o").alias("value"), F.col("o_kind").alias("kind")))
                      .alias("str"))


OBJECT_STRING_FORMS_SQL = graph_sql("""
SELECT s, p, o, o_kind, CASE WHEN o_kind = 'bnode' THEN NULL ELSE o END AS str FROM g
WHERE p IN ('http://kg.example.org/def/address', 'http://kg.example.org/def/homepage',
            'http://kg.example.org/def/worksFor')
""")


def email_domain_regex(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses in two domains: REGEX with the 'i' flag, anchored at the end."""
    g = load_graph(spark, root)
    sol = P.match(g, Var("person"), EX + "email", Var("email")).filter(
        F.col("email")["kind"] == LITERAL)
    return sol.filter(fn_regex(_v("email"), r"@(mail|post)\.example\.(com|net)$", "i")).select(
        _v("person").alias("person"), _v("email").alias("email"))


EMAIL_DOMAIN_REGEX_SQL = graph_sql("""
SELECT s AS person, o AS email FROM g WHERE p = 'http://kg.example.org/def/email'
  AND o_kind = 'literal' AND regexp_matches(o, '@(mail|post)\\.example\\.(com|net)$', 'i')
""")


def _birth_dates(g: DataFrame, cls: str, name: str) -> DataFrame:
    sol = P.join(instances(g, cls, name), P.match(g, Var(name), EX + "birthDate", d))
    return sol.select(_v(name).alias(name),
                      lx.date_value(F.col("d")["value"], F.col("d")["datatype"]).alias("birth_date"))


def born_before_1970(spark: SparkSession, root: str) -> DataFrame:
    """Persons born before 1970-01-01, comparing xsd:date values."""
    dates = _birth_dates(load_graph(spark, root), EX + "Person", "person")
    return dates.filter(F.col("birth_date") < F.lit(datetime.date(1970, 1, 1)))


_DATE_SQL = ("CASE WHEN {t}.o_datatype = 'http://www.w3.org/2001/XMLSchema#date' "
             "AND regexp_full_match(trim({t}.o), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             "THEN TRY_CAST(trim({t}.o) AS DATE) END")

BORN_BEFORE_1970_SQL = graph_sql(f"""
SELECT t.s AS person, {_DATE_SQL.format(t='d')} AS birth_date FROM g t
JOIN g d ON d.s = t.s AND d.p = 'http://kg.example.org/def/birthDate'
WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND t.o = 'http://kg.example.org/def/Person' AND t.o_kind = 'iri'
  AND {_DATE_SQL.format(t='d')} < DATE '1970-01-01'
""")


def oldest_customers(spark: SparkSession, root: str) -> DataFrame:
    """The five customers with the earliest birth dates."""
    g = load_graph(spark, root)
    customers = instances(g, EX + "Customer", "c", iri_only=True)
    dates = (P.join(customers, P.match(g, c, EX + "birthDate", d))
             .select(_v("c").alias("customer"),
                     lx.date_value(F.col("d")["value"], F.col("d")["datatype"]).alias("bd"))
             .groupBy("customer").agg(F.min("bd").alias("birth_date"))
             .filter(F.col("birth_date").isNotNull()))
    order = [F.col("birth_date").asc(), F.col("customer").asc()]
    top = dates.orderBy(*order).limit(5)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer", "birth_date")


OLDEST_CUSTOMERS_SQL = graph_sql(f"""
, bd AS (
  SELECT t.s AS customer, MIN({_DATE_SQL.format(t='d')}) AS birth_date FROM g t
  JOIN g d ON d.s = t.s AND d.p = 'http://kg.example.org/def/birthDate'
  WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
    AND t.o = 'http://kg.example.org/def/Customer' AND t.o_kind = 'iri'
    AND NOT starts_with(t.s, '_:')
  GROUP BY t.s)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY birth_date, customer) AS INTEGER) AS rank, customer, birth_date
FROM bd WHERE birth_date IS NOT NULL ORDER BY birth_date, customer LIMIT 5
""")


def display_names(spark: SparkSession, root: str) -> DataFrame:
    """A display name per person: COALESCE of least label, least e-mail and the IRI text."""
    g = load_graph(spark, root)
    persons = instances(g, EX + "Person", "p").select(F.col("p").alias("pt"),
                                                      _v("p").alias("person"))
    least_label = labels(g).groupBy(F.col("s").alias("person")).agg(F.min("label").alias("label"))
    least_mail = (g.filter(F.col("p") == EX + "email")
                  .groupBy(F.col("s").alias("person")).agg(F.min("o").alias("email")))
    df = persons.join(least_label, "person", "left").join(least_mail, "person", "left")
    return df.select(
        "person",
        F.coalesce("label", "email", fn_str(F.col("pt"))).alias("display"),
        F.when(F.col("label").isNotNull(), "label").when(F.col("email").isNotNull(), "email")
        .otherwise("iri").alias("source"))


DISPLAY_NAMES_SQL = graph_sql("""
, per AS (SELECT DISTINCT s AS person FROM g WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND o = 'http://kg.example.org/def/Person' AND o_kind = 'iri'),
ll AS (SELECT s, MIN(label) AS label FROM labels GROUP BY s),
em AS (SELECT s, MIN(o) AS email FROM g WHERE p = 'http://kg.example.org/def/email' GROUP BY s)
SELECT per.person,
       COALESCE(ll.label, em.email, CASE WHEN starts_with(per.person, '_:') THEN NULL ELSE per.person END) AS display,
       CASE WHEN ll.label IS NOT NULL THEN 'label' WHEN em.email IS NOT NULL THEN 'email' ELSE 'iri' END AS source
FROM per LEFT JOIN ll ON ll.s = per.person LEFT JOIN em ON em.s = per.person
""")


def make_typed_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per product: an IRI minted from its SKU and its English labels re-tagged en-GB."""
    g = load_graph(spark, root)
    skus = P.join(instances(g, EX + "Product", "x"), P.match(g, x, EX + "sku", Var("k")))
    english = P.match(g, x, RDFS_LABEL, Var("l")).filter(F.col("l")["lang"] == "en")
    sol = P.optional(skus, english)
    tagged = fn_strlang(_v("l"), "en-GB")
    return sol.select(
        _v("x").alias("product"),
        F.concat(F.lit("http://kg.example.org/id/sku/"), _v("k")).alias("sku_iri"),
        F.when(F.col("l").isNotNull(), tagged["value"]).alias("label_text"),
        F.when(F.col("l").isNotNull(), tagged["lang"]).alias("label_lang")).distinct()


MAKE_TYPED_TERMS_SQL = graph_sql("""
SELECT DISTINCT t.s AS product, 'http://kg.example.org/id/sku/' || k.o AS sku_iri,
       l.label AS label_text, CASE WHEN l.label IS NOT NULL THEN 'en-gb' END AS label_lang
FROM g t JOIN g k ON k.s = t.s AND k.p = 'http://kg.example.org/def/sku'
LEFT JOIN labels l ON l.s = t.s AND l.label_lang = 'en'
WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND t.o = 'http://kg.example.org/def/Product' AND t.o_kind = 'iri'
""")


def volatile_columns(spark: SparkSession, root: str) -> DataFrame:
    """NOW(), RAND(), UUID() and STRUUID() per purchase."""
    g = load_graph(spark, root)
    return purchases(g).select(_v("u").alias("purchase")).distinct().select(
        "purchase", F.current_timestamp().alias("now"), F.rand().alias("rand"),
        fn_uuid_iri().alias("uuid"), fn_struuid().alias("struuid"))


# -- grouping and aggregation ----------------------------------------------------------

def purchases_per_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: solutions and bound optional notes (COUNT(*) and COUNT(?note))."""
    g = load_graph(spark, root)
    sol = P.optional(P.join(purchases(g), P.match(g, u, EX + "channel", Var("ch"))),
                     P.match(g, u, EX + "note", Var("note")))
    return sol.groupBy(_v("ch").alias("channel")).agg(
        F.count(F.lit(1)).alias("solutions"), F.count("note").alias("with_note"))


PURCHASES_PER_CHANNEL_SQL = graph_sql(f"""
, {_PURCHASE_SQL}
SELECT ch.o AS channel, COUNT(*) AS solutions, COUNT(n.o) AS with_note FROM purch
JOIN g ch ON ch.s = purch.s AND ch.p = 'http://kg.example.org/def/channel'
LEFT JOIN g n ON n.s = purch.s AND n.p = 'http://kg.example.org/def/note'
GROUP BY ch.o
""")


def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per category: products and price SUM/AVG/MIN/MAX; one ill-typed price voids SUM and AVG."""
    g = load_graph(spark, root)
    sol = P.match_all(g, [(x, RDF_TYPE, EX + "Product"), (x, EX + "category", Var("cat")),
                          (x, EX + "price", Var("pr"))])
    v = lx.decimal_text(F.col("pr")["value"], F.col("pr")["datatype"])
    df = sol.select(_v("x").alias("x"), _v("cat").alias("category"), v.alias("v"))
    bad = F.sum(F.when(F.col("v").isNull(), 1).otherwise(0))
    ranked = F.when(F.col("v").isNotNull(), F.struct(lx.number_key(F.col("v"), F.lit(lx.XSD_DECIMAL)), "v"))
    dec2 = DecimalType(38, 2)
    return df.groupBy("category").agg(
        F.count_distinct("x").alias("products"),
        bad.alias("bad_prices"),
        F.when(bad == 0, plain_text(exact_sum(F.col("v")))).try_cast(dec2).alias("sum_price"),
        F.when(bad == 0, F.avg(F.col("v").cast("double"))).alias("avg_price"),
        F.min(ranked)["v"].try_cast(dec2).alias("min_price"),
        F.max(ranked)["v"].try_cast(dec2).alias("max_price"))


CATEGORY_PRICE_STATS_SQL = graph_sql(f"""
, sol AS (
  SELECT t.s AS x, ca.o AS category, {_DEC_SQL.format(t='pr')} AS v FROM g t
  JOIN g ca ON ca.s = t.s AND ca.p = 'http://kg.example.org/def/category'
  JOIN g pr ON pr.s = t.s AND pr.p = 'http://kg.example.org/def/price'
  WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
    AND t.o = 'http://kg.example.org/def/Product' AND t.o_kind = 'iri')
SELECT category, COUNT(DISTINCT x) AS products,
       SUM(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS bad_prices,
       CASE WHEN SUM(CASE WHEN v IS NULL THEN 1 ELSE 0 END) = 0 THEN CAST(SUM(v) AS DECIMAL(38,2)) END AS sum_price,
       CASE WHEN SUM(CASE WHEN v IS NULL THEN 1 ELSE 0 END) = 0 THEN AVG(CAST(v AS DOUBLE)) END AS avg_price,
       CAST(MIN(v) AS DECIMAL(38,2)) AS min_price, CAST(MAX(v) AS DECIMAL(38,2)) AS max_price
FROM sol GROUP BY category
""")


def group_concat_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled product: its label texts sorted and joined by spaces, and the least one."""
    g = load_graph(spark, root)
    products = instances(g, EX + "Product", "x").select(_v("x").alias("product"))
    labelled = products.join(labels(g).withColumnRenamed("s", "product"), "product")
    return labelled.groupBy("product").agg(
        F.array_join(F.array_sort(F.collect_list("label")), " ").alias("labels"),
        F.min("label").alias("sample"))


GROUP_CONCAT_LABELS_SQL = graph_sql("""
SELECT t.s AS product, string_agg(l.label, ' ' ORDER BY l.label) AS labels, MIN(l.label) AS sample
FROM g t JOIN labels l ON l.s = t.s
WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND t.o = 'http://kg.example.org/def/Product' AND t.o_kind = 'iri'
GROUP BY t.s
""")

LAST_MONTH = (datetime.datetime(2026, 12, 1), datetime.datetime(2027, 1, 1))


def frequent_buyers_last_month(spark: SparkSession, root: str) -> DataFrame:
    """Buyers of more than three distinct products in December 2026 (UTC)."""
    g = load_graph(spark, root)
    sol = P.match_all(g, [(u, RDF_TYPE, EX + "Purchase"), (u, EX + "purchasedAt", Var("t")),
                          (u, EX + "buyer", b), (u, EX + "item", i)]).filter(
        F.col("u")["kind"] == IRI)
    at = lx.datetime_utc(F.col("t")["value"], F.col("t")["datatype"])
    lo, hi = LAST_MONTH
    recent = sol.filter((at >= F.lit(lo).cast("timestamp_ntz")) & (at < F.lit(hi).cast("timestamp_ntz")))
    return (recent.groupBy(_v("b").alias("buyer")).agg(F.count_distinct(_v("i")).alias("products"))
            .filter(F.col("products") > 3))


FREQUENT_BUYERS_LAST_MONTH_SQL = graph_sql(f"""
, {_PURCHASE_SQL}
, stamped AS (
  SELECT purch.s AS u, trim(t.o) AS lex FROM purch
  JOIN g t ON t.s = purch.s AND t.p = 'http://kg.example.org/def/purchasedAt'
  WHERE t.o_datatype = 'http://www.w3.org/2001/XMLSchema#dateTime'
    AND regexp_full_match(trim(t.o),
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')),
parsed AS (
  SELECT u, TRY_CAST(replace(substr(lex, 1, 19), 'T', ' ') AS TIMESTAMP) AS local,
         regexp_extract(lex, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1) AS zone
  FROM stamped),
utc AS (
  SELECT u, local - to_minutes(CASE WHEN zone IN ('', 'Z') THEN 0
         ELSE (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(zone, 2, 2) AS INTEGER) * 60 + CAST(substr(zone, 5, 2) AS INTEGER)) END) AS utc_at
  FROM parsed WHERE local IS NOT NULL AND substr(CAST(local AS VARCHAR), 12, 2) <> '24')
SELECT bb.o AS buyer, COUNT(DISTINCT it.o) AS products FROM utc
JOIN g bb ON bb.s = utc.u AND bb.p = 'http://kg.example.org/def/buyer'
JOIN g it ON it.s = utc.u AND it.p = 'http://kg.example.org/def/item'
WHERE utc_at >= TIMESTAMP '2026-12-01 00:00:00' AND utc_at < TIMESTAMP '2027-01-01 00:00:00'
GROUP BY bb.o HAVING COUNT(DISTINCT it.o) > 3
""")


def order_persons_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Persons ordered by a mixed-type age with SPARQL term ordering, unbound first."""
    g = load_graph(spark, root)
    sol = P.optional(instances(g, EX + "Person", "p"), P.match(g, p, EX + "age", Var("a")))
    a = F.col("a")
    iv = lx.number_key(lx.integer_text(a["value"], a["datatype"]), F.lit(lx.XSD_INTEGER))
    group = (F.when(a.isNull(), 0).when(a["kind"] == "bnode", 1).when(a["kind"] == IRI, 2)
             .when(iv.isNotNull(), 3).otherwise(4))
    df = sol.select(_v("p").alias("person"), a["value"].alias("age"),
                    group.alias("_g"), iv.alias("_iv"))
    order = [F.col("_g").asc(), F.col("_iv").asc_nulls_first(),
             F.when(F.col("_g") != 3, F.col("age")).asc_nulls_first(),
             F.col("person").asc(), F.col("age").asc_nulls_first()]
    return with_position(df, order, "pos").select("pos", "person", "age")


def page_of_entities(spark: SparkSession, root: str, offset: int = 200,
                     limit: int = 100) -> DataFrame:
    """The third page of 100 typed (entity, type) solutions ordered by entity, type."""
    g = load_graph(spark, root)
    sol = P.match(g, Var("entity"), RDF_TYPE, Var("type")).select(
        _v("entity").alias("entity"), _v("type").alias("type")).distinct()
    order = [F.col("entity").asc(), F.col("type").asc()]
    page = sol.orderBy(*order).offset(offset).limit(limit)
    return page.select((F.row_number().over(Window.orderBy(*order)) + offset).cast("bigint")
                       .alias("pos"), "entity", "type")


PAGE_OF_ENTITIES_SQL = graph_sql("""
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY s, o) AS pos, s AS entity, o AS type
  FROM (SELECT DISTINCT s, o FROM g WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'))
WHERE pos BETWEEN 201 AND 300
""")


def purchases_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per year and month as written, and how many carry a time zone."""
    g = load_graph(spark, root)
    sol = P.join(purchases(g), P.match(g, u, EX + "purchasedAt", Var("t")))
    t = F.col("t")
    valid = (t["datatype"] == lx.XSD_DATETIME) & lx.datetime_local(t["value"]).isNotNull()
    local = lx.datetime_local(t["value"])
    df = sol.filter(valid).select(
        _v("u").alias("u"), F.year(local).alias("year"), F.month(local).alias("month"),
        (lx.datetime_zone(t["value"]) != "").alias("zoned"))
    return df.groupBy("year", "month").agg(
        F.count_distinct("u").alias("purchases"),
        F.count_distinct(F.when(F.col("zoned"), F.col("u"))).alias("zoned"))


# -- property paths ---------------------------------------------------------------------

def fixed_length_paths(spark: SparkSession, root: str) -> DataFrame:
    """A sequence, an inverse, an alternative and a negated property set over the graph."""
    g = load_graph(spark, root)

    def step(pred):
        df = g.filter(F.col("p") == pred)
        return df.select(F.col("s").alias("src"), F.col("o").alias("dst"),
                         F.col("o_kind").alias("kind"))

    buyer = step(EX + "buyer").filter(F.col("kind") != LITERAL).drop("kind")
    works = step(EX + "worksFor").drop("kind")
    seq = paths.sequence(buyer, works).select(F.lit("seq").alias("path"),
                                               F.col("src").alias("start"), F.col("dst").alias("end"))
    inv = paths.inverse(step(EX + "performer").drop("kind")).select(
        F.lit("inv").alias("path"), F.col("src").alias("start"), F.col("dst").alias("end"))
    alt = g.filter(F.col("p").isin(EX + "worksFor", EX + "memberOf")).select(
        F.lit("alt").alias("path"), F.col("s").alias("start"), F.col("o").alias("end"))
    neg = g.filter(~F.col("p").isin(RDF_TYPE, RDFS_LABEL)).select(
        F.lit("neg").alias("path"), F.col("s").alias("start"), F.col("o").alias("end"))
    return seq.unionByName(inv).unionByName(alt).unionByName(neg)


FIXED_LENGTH_PATHS_SQL = graph_sql("""
SELECT 'seq' AS path, a.s AS start, b.o AS "end" FROM g a JOIN g b ON b.s = a.o
  AND b.p = 'http://kg.example.org/def/worksFor'
  WHERE a.p = 'http://kg.example.org/def/buyer' AND a.o_kind <> 'literal'
UNION ALL
SELECT 'inv', o, s FROM g WHERE p = 'http://kg.example.org/def/performer'
UNION ALL
SELECT 'alt', s, o FROM g WHERE p IN ('http://kg.example.org/def/worksFor', 'http://kg.example.org/def/memberOf')
UNION ALL
SELECT 'neg', s, o FROM g WHERE p NOT IN ('http://www.w3.org/1999/02/22-rdf-syntax-ns#type',
                                        'http://www.w3.org/2000/01/rdf-schema#label')
""")


def reports_to_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every (employee, manager) pair joined by one or more ex:reportsTo steps."""
    g = load_graph(spark, root)
    pairs = paths.closure(paths.edges(g, EX + "reportsTo"))
    return pairs.select(F.col("src").alias("employee"), F.col("dst").alias("manager"))


REPORTS_TO_CLOSURE_SQL = graph_sql("""
, step AS (SELECT DISTINCT s AS src, o AS dst FROM g
           WHERE p = 'http://kg.example.org/def/reportsTo' AND o_kind IN ('iri', 'bnode')),
reach(src, dst) AS (
  SELECT src, dst FROM step
  UNION
  SELECT r.src, s.dst FROM reach r JOIN step s ON s.src = r.dst)
SELECT src AS employee, dst AS manager FROM reach
""", recursive=True)


def subclass_instances(spark: SparkSession, root: str) -> DataFrame:
    """Each typed resource with every class it belongs to through rdfs:subClassOf*."""
    g = load_graph(spark, root)
    types = distinct_rows(g.filter(F.col("p") == RDF_TYPE).select(F.col("s").alias("entity"), F.col("o").alias("class")))
    supers = paths.closure(paths.edges(g, RDFS_SUBCLASSOF))
    inherited = types.join(supers, types["class"] == supers["src"]).select(
        "entity", F.col("dst").alias("class"))
    return distinct_rows(types.unionByName(inherited))


SUBCLASS_INSTANCES_SQL = graph_sql("""
, step AS (SELECT DISTINCT s AS src, o AS dst FROM g
           WHERE p = 'http://www.w3.org/2000/01/rdf-schema#subClassOf' AND o_kind IN ('iri', 'bnode')),
reach(src, dst) AS (
  SELECT src, dst FROM step
  UNION
  SELECT r.src, s.dst FROM reach r JOIN step s ON s.src = r.dst),
types AS (SELECT DISTINCT s AS entity, o AS class FROM g
          WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')
SELECT entity, class FROM types
UNION
SELECT t.entity, r.dst FROM types t JOIN reach r ON r.src = t.class
""", recursive=True)


def category_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Products per category, counting every narrower category under it (skos:broader+)."""
    g = load_graph(spark, root)
    categories = g.filter((F.col("p") == RDF_TYPE) & (F.col("o") == SKOS_CONCEPT)
                          & (F.col("o_kind") == IRI)).select(
        F.col("s").alias("category")).filter(~F.col("category").startswith("_:")).distinct()
    placed = P.join(instances(g, EX + "Product", "x"), P.match(g, x, EX + "category", Var("k"))).where(
        F.col("k")["kind"] == IRI)
    placed = placed.select(_v("x").alias("x"), _v("k").alias("k")).distinct()
    up = paths.closure(paths.edges(g, SKOS_BROADER))
    direct = placed.select("x", F.col("k").alias("category"))
    via = placed.join(up, placed["k"] == up["src"]).select("x", F.col("dst").alias("category"))
    counted = direct.unionByName(via).groupBy("category").agg(
        F.count_distinct("x").alias("products"))
    return categories.join(counted, "category", "left").select(
        "category", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"))


CATEGORY_ANCESTORS_SQL = graph_sql("""
, step AS (SELECT DISTINCT s AS src, o AS dst FROM g
           WHERE p = 'http://www.w3.org/2004/02/skos/core#broader' AND o_kind IN ('iri', 'bnode')),
reach(src, dst) AS (
  SELECT src, src FROM step UNION SELECT dst, dst FROM step
  UNION
  SELECT r.src, s.dst FROM reach r JOIN step s ON s.src = r.dst),
cats AS (SELECT DISTINCT s AS category FROM g
         WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
           AND o = 'http://www.w3.org/2004/02/skos/core#Concept' AND NOT starts_with(s, '_:')),
placed AS (SELECT DISTINCT t.s AS x, k.o AS k FROM g t
           JOIN g k ON k.s = t.s AND k.p = 'http://kg.example.org/def/category' AND k.o_kind = 'iri'
           WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
             AND t.o = 'http://kg.example.org/def/Product' AND t.o_kind = 'iri'),
hits AS (SELECT x, k AS category FROM placed
         UNION SELECT p.x, r.dst FROM placed p JOIN reach r ON r.src = p.k)
SELECT c.category, COUNT(DISTINCT h.x) AS products
FROM cats c LEFT JOIN hits h ON h.category = c.category GROUP BY c.category
""", recursive=True)
