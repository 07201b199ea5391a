"""Purchase-line operators: typing and quarantine, spend, invoices, products, customers.

Every operator takes the raw ``user_purchase`` frame (text columns as delivered)
or the accepted typed lines and returns a DataFrame. Aggregations group on
their output keys only, so Spark combines partial aggregates map-side before the
shuffle; that keeps the customer holding a tenth of all lines from landing in
one task. Distinct counts go through Spark's expand-and-aggregate plan, which is
partial on both levels.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.conform import PURCHASE_COLUMNS, PURCHASES, conform, keep_rows, typed_columns
from shopscope.operators.ranking import rank_within_groups, top_k_per_group
from shopscope.session import checkpointed

RAW_COLUMNS = PURCHASE_COLUMNS + ["file_name"]


def _line_value() -> Column:
    """quantity * unit_price as an exact decimal(19,3); NULL when either is NULL."""
    return F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")


def _cancelled() -> Column:
    return F.col("invoice_number").startswith("C")


def conform_purchases(raw: DataFrame) -> DataFrame:
    """Raw lines with typed values ``t_*`` and a rejection ``reason`` (NULL if accepted)."""
    return conform(raw, PURCHASES)


def accepted_purchases(raw: DataFrame, with_file_name: bool = False) -> DataFrame:
    """The accepted lines, typed, repeats kept."""
    return accepted_lines(conform_purchases(raw), with_file_name)


def accepted_lines(conformed: DataFrame, with_file_name: bool = False) -> DataFrame:
    cols = typed_columns(PURCHASES)
    if with_file_name:
        cols = [F.col("file_name")] + cols
    return conformed.select(keep_rows(F.col("reason").isNull(), cols))


def rejected_lines(conformed: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in RAW_COLUMNS] + [F.col("reason")]
    return conformed.select(keep_rows(F.col("reason").isNotNull(), cols))


def purchase_rejects(raw: DataFrame) -> DataFrame:
    """Rejected lines with their nine raw columns and the first failing column."""
    return rejected_lines(conform_purchases(raw))


def purchase_load_counts(raw: DataFrame) -> DataFrame:
    """Source, loaded and rejected line counts in one pass over the source."""
    c = conform_purchases(raw)
    return c.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded_rows"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_rows"),
    )


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Net spend per customer: exact sum of quantity * unit_price, returns subtracted."""
    return (
        purchases.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(_line_value()).cast("decimal(18,5)").alias("amount_spent"))
    )


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """One row per invoice: smallest customer, country and date, line count, units, net value."""
    return purchases.groupBy("invoice_number").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("country").alias("country"),
        F.min("invoice_date").alias("invoice_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(_line_value()).alias("total"),
    ).withColumn("cancelled", _cancelled())


def _month(ts: str) -> Column:
    return F.trunc(F.to_date(F.col(ts)), "month")


def spend_by_country_month(purchases: DataFrame) -> DataFrame:
    """Net revenue, invoices, customers and cancelled invoices per country and month."""
    return (
        purchases.filter(F.col("invoice_date").isNotNull())
        .groupBy("country", _month("invoice_date").alias("month"))
        .agg(
            F.sum(_line_value()).alias("revenue"),
            F.count_distinct("invoice_number").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct(F.when(_cancelled(), F.col("invoice_number"))).alias("cancellations"),
        )
    )


def top_products_by_country(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest net revenue per country (ties by stock_code)."""
    per_product = purchases.groupBy("country", "stock_code").agg(
        F.sum(_line_value()).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.min("detail").alias("detail"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("stock_code").asc_nulls_last()]
    ranked = top_k_per_group(per_product, ["country"], order, k, salt_by=["stock_code"])
    return ranked.select("country", F.col("rank").cast("int"), "stock_code", "detail", "revenue", "units")


def product_return_rates(purchases: DataFrame) -> DataFrame:
    """Per product: units sold, units returned (negative lines) and their ratio."""
    q = F.col("quantity")
    agg = purchases.filter(q.isNotNull()).groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("returned"),
    )
    return agg.withColumn(
        "return_rate",
        F.when(F.col("sold") != 0, F.col("returned").cast("double") / F.col("sold")),
    )


def hourly_sales_profile(purchases: DataFrame) -> DataFrame:
    """Revenue and distinct invoices per weekday (1 = Monday) and hour of day."""
    ts = F.col("invoice_date")
    return (
        purchases.filter(ts.isNotNull())
        .groupBy(
            (F.weekday(ts) + 1).cast("int").alias("weekday"),
            F.hour(ts).cast("int").alias("hour"),
        )
        .agg(
            F.sum(_line_value()).alias("revenue"),
            F.count_distinct("invoice_number").alias("invoices"),
        )
    )


def price_variation_products(purchases: DataFrame) -> DataFrame:
    """Products sold (positive quantity) at two or more distinct unit prices."""
    return (
        purchases.filter((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
        .groupBy("stock_code")
        .agg(
            F.count_distinct("unit_price").alias("prices"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter(F.col("prices") >= 2)
    )


def customer_rfm(purchases: DataFrame, as_of: date | str = "2024-01-01") -> DataFrame:
    """Recency, frequency and monetary value per customer as of ``as_of``."""
    as_of_col = F.to_date(F.lit(str(as_of)))
    valid = purchases.filter(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    kept = ~F.coalesce(_cancelled(), F.lit(False))
    agg = valid.groupBy("customer_id").agg(
        F.max(F.when(kept, F.col("invoice_date"))).alias("last_purchase"),
        F.count_distinct(F.when(kept, F.col("invoice_number"))).alias("frequency"),
        F.sum(_line_value()).alias("monetary"),
    )
    return agg.select(
        "customer_id",
        "last_purchase",
        F.datediff(as_of_col, F.to_date("last_purchase")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Active customers per first-purchase month and months since it."""
    valid = purchases.filter(
        F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()
        & ~F.coalesce(_cancelled(), F.lit(False))
    )
    # One row per customer with the set of months they bought in; the set is bounded
    # by the calendar, not by the number of lines, and is combined map-side.
    months = valid.groupBy("customer_id").agg(F.collect_set(_month("invoice_date")).alias("months"))
    exploded = months.select(
        F.array_min("months").alias("cohort"), F.explode("months").alias("month")
    )
    since = (
        (F.year("month") - F.year("cohort")) * 12 + (F.month("month") - F.month("cohort"))
    ).cast("int")
    counts = exploded.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    # months_since 0 holds every customer of the cohort; the frame is cohorts x months, small.
    w = Window.partitionBy("cohort")
    return counts.withColumn(
        "cohort_size", F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(w)
    ).withColumn("retention", F.col("active") / F.col("cohort_size"))


def _frequent_pairs(purchases: DataFrame, min_support: int) -> tuple[DataFrame, Column]:
    """Product pairs bought together on at least ``min_support`` invoices, with the
    supports of both products, and the number of baskets as a scalar column.

    A pair can only reach the threshold if both products do, so baskets are first
    cut down to frequent products (Apriori pruning) and only those pairs are
    formed; pairs are counted with a map-side combine. The self-join is on the
    invoice, and adaptive skew handling splits an oversized invoice over tasks.
    """
    baskets = (
        purchases.filter(
            (F.col("quantity") > 0) & ~F.coalesce(_cancelled(), F.lit(False))
            & F.col("stock_code").isNotNull() & F.col("invoice_number").isNotNull()
        )
        .select("invoice_number", "stock_code")
        .distinct()
    )
    # baskets feed the basket count, the supports and both sides of the pair join;
    # materialising them once keeps the purchase lines from being typed four times
    baskets = checkpointed(baskets)
    n_baskets = baskets.select(F.count_distinct("invoice_number")).scalar()
    support = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("support"))
    # frequent products get a number each, so pairs are formed and counted on two longs
    # instead of two strings; the checkpoint keeps the numbers as they are
    frequent = checkpointed(support.filter(F.col("support") >= min_support).withColumn("pid", F.monotonically_increasing_id()))
    items = baskets.join(frequent.select("stock_code", "pid"), "stock_code").select("invoice_number", "pid")
    a = items.select("invoice_number", F.col("pid").alias("a"))
    b = items.select("invoice_number", F.col("pid").alias("b"))
    pairs = (
        a.join(b, "invoice_number")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .filter(F.col("invoices") >= min_support)
    )
    product = F.struct("stock_code", "support")
    both = pairs.join(frequent.select(F.col("pid").alias("a"), product.alias("x")), "a").join(
        frequent.select(F.col("pid").alias("b"), product.alias("y")), "b")
    named = both.select("invoices", F.least("x", "y").alias("first"), F.greatest("x", "y").alias("second")).select(
        F.col("first.stock_code").alias("product_a"), F.col("second.stock_code").alias("product_b"), "invoices",
        F.col("first.support").alias("support_a"), F.col("second.support").alias("support_b"))
    return named, n_baskets


def basket_pair_counts(purchases: DataFrame, min_support: int = 20) -> DataFrame:
    """Product pairs bought together on at least ``min_support`` invoices, with lift."""
    pairs, n_baskets = _frequent_pairs(purchases, min_support)
    return pairs.withColumn(
        "lift", (F.col("invoices") * n_baskets / (F.col("support_a") * F.col("support_b"))).cast("double")
    )


def basket_pair_rules(pair_counts: DataFrame, n_baskets: Column | int) -> DataFrame:
    """Association rules from pair counts: both directions of every frequent pair.

    ``confidence`` is the share of baskets holding the antecedent that also hold
    the consequent; ``lift`` compares the pair's support with independence.
    """
    ab = pair_counts.select(
        F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "invoices",
        F.col("support_a").alias("antecedent_support"), F.col("support_b").alias("consequent_support"),
    )
    ba = pair_counts.select(
        F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "invoices",
        F.col("support_b").alias("antecedent_support"), F.col("support_a").alias("consequent_support"),
    )
    rules = ab.unionByName(ba)
    n = n_baskets if isinstance(n_baskets, Column) else F.lit(n_baskets)
    return rules.select(
        "antecedent", "consequent", "invoices",
        (F.col("invoices") / F.col("antecedent_support")).cast("double").alias("confidence"),
        (F.col("invoices") * n / (F.col("antecedent_support") * F.col("consequent_support")))
        .cast("double").alias("lift"),
    )


def basket_rules(purchases: DataFrame, min_support: int = 20) -> DataFrame:
    """Association rules (both directions) over the frequent pairs of ``basket_pair_counts``."""
    pairs, n_baskets = _frequent_pairs(purchases, min_support)
    return basket_pair_rules(pairs, n_baskets)


def customer_main_country(purchases: DataFrame) -> DataFrame:
    """Each customer's country with most lines (ties by smallest text)."""
    counts = (
        purchases.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("customer_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), "country")).alias("b"))
    return best.select("customer_id", F.col("b.country").alias("country"))


def customer_spend_rank(purchases: DataFrame) -> DataFrame:
    """Customers ranked by spend within their main country, with running revenue share.

    One aggregation per (customer, country) gives both the line counts that pick
    the main country and the spend, so the purchase lines are read once.
    """
    per_country = (
        purchases.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_line_value()).alias("v"))
    )
    base = per_country.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "country")).alias("b"),
        F.sum("v").cast("decimal(18,5)").alias("spend"),
    ).select("customer_id", F.col("b.country").alias("country"), "spend")
    base = checkpointed(base)
    order = [F.col("spend").desc_nulls_last(), F.col("customer_id").asc()]
    ranked = rank_within_groups(base, ["country"], order, value_col="spend", running_col="running")
    totals = base.groupBy(F.col("country").alias("_country")).agg(F.sum("spend").alias("_total"))
    out = ranked.join(totals, F.col("country").eqNullSafe(F.col("_country")), "left")
    share = F.when(F.col("_total") != 0, F.col("running") / F.col("_total").cast("double"))
    return out.select("country", "customer_id", F.col("rank").cast("int"), "spend", share.alias("cumulative_share"))


def purchase_file_report(raw: DataFrame) -> DataFrame:
    """Per delivery file: lines, exact repeats, rejects, late lines and invoice span."""
    c = conform_purchases(raw)
    file_date = F.try_to_timestamp(F.regexp_extract("file_name", r"([0-9]{8})", 1), F.lit("yyyyMMdd")).cast("date")
    accepted = F.col("reason").isNull()
    late = accepted & (F.datediff(file_date, F.to_date("t_invoice_date")) > 7)
    # a digest tells lines apart as well as their text does, and is shorter to sort and send
    line = F.unhex(F.sha2(F.to_json(F.struct(*RAW_COLUMNS), {"ignoreNullFields": "false"}), 256))
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count(F.lit(1)) - F.count_distinct(line)).alias("repeats"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.count(F.when(late, 1)).alias("late"),
        F.min(F.when(accepted, F.col("t_invoice_date"))).alias("first_invoice"),
        F.max(F.when(accepted, F.col("t_invoice_date"))).alias("last_invoice"),
    )


_INT_RE = r"^[+-]?[0-9]+\z"
_DOUBLE_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_purchase_types(raw: DataFrame) -> DataFrame:
    """The type a schema-inferring CSV read would give each raw purchase column.

    One aggregation pass computes, per column, whether every present value is an
    int, a bigint or a double, and how many are NULL or empty; the one-row
    result is then unpivoted.
    """
    aggs = []
    for name in PURCHASE_COLUMNS:
        v = F.col(name)
        present = v.isNotNull() & (v != "")
        is_int = v.rlike(_INT_RE) & v.try_cast("int").isNotNull()
        is_big = v.rlike(_INT_RE) & v.try_cast("bigint").isNotNull()
        is_dbl = v.rlike(_DOUBLE_RE)
        aggs += [
            F.count(F.when(present, 1)).alias(f"{name}__n"),
            F.count(F.when(present & ~is_int, 1)).alias(f"{name}__not_int"),
            F.count(F.when(present & ~is_big, 1)).alias(f"{name}__not_big"),
            F.count(F.when(present & ~is_dbl, 1)).alias(f"{name}__not_dbl"),
            F.count(F.when(~present, 1)).alias(f"{name}__nulls"),
        ]
    one = raw.agg(*aggs)
    rows = []
    for name in PURCHASE_COLUMNS:
        n, ni, nb, nd = (F.col(f"{name}__{s}") for s in ("n", "not_int", "not_big", "not_dbl"))
        kind = (
            F.when(n == 0, "string").when(ni == 0, "int").when(nb == 0, "bigint")
            .when(nd == 0, "double").otherwise("string")
        )
        rows.append(F.struct(F.lit(name).alias("column_name"), kind.alias("inferred_type"),
                             F.col(f"{name}__nulls").alias("nulls")))
    return one.select(F.inline(F.array(*rows)))


# Reference SQL (DuckDB dialect, over a view ``user_purchase``) stating what the
# operators above return; tests compare each operator with it.

ACCEPTED_PURCHASES_SQL = r"""
WITH cleaned AS (
  SELECT *,
    NULLIF(trim(invoice_number), '') AS s_invoice_number,
    NULLIF(trim(stock_code), '') AS s_stock_code,
    NULLIF(trim(detail), '') AS s_detail,
    NULLIF(trim(quantity), '') AS s_quantity,
    NULLIF(trim(invoice_date), '') AS s_invoice_date,
    NULLIF(trim(unit_price), '') AS s_unit_price,
    NULLIF(trim(customer_id), '') AS s_customer_id,
    NULLIF(trim(country), '') AS s_country
  FROM user_purchase
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_quantity, '[+-]?[0-9]+') THEN TRY_CAST(s_quantity AS INTEGER) END AS t_quantity,
    CASE WHEN regexp_full_match(s_invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(s_invoice_date, '%m/%d/%Y %H:%M') END AS t_invoice_date,
    CASE WHEN regexp_full_match(s_unit_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          AND abs(round(TRY_CAST(s_unit_price AS DECIMAL(38,20)), 3)) < 100000
         THEN CAST(round(TRY_CAST(s_unit_price AS DECIMAL(38,20)), 3) AS DECIMAL(8,3)) END AS t_unit_price,
    CASE WHEN regexp_full_match(s_customer_id, '[+-]?([0-9]+(\.0*)?|\.0+)')
         THEN CASE WHEN regexp_replace(s_customer_id, '\.0*$', '') IN ('', '+', '-') THEN 0
                   ELSE TRY_CAST(regexp_replace(s_customer_id, '\.0*$', '') AS INTEGER) END
         END AS t_customer_id
  FROM cleaned
), judged AS (
  SELECT *,
    CASE
      WHEN s_invoice_number IS NOT NULL AND length(s_invoice_number) > 10 THEN 'invoice_number'
      WHEN s_stock_code IS NOT NULL AND length(s_stock_code) > 20 THEN 'stock_code'
      WHEN s_detail IS NOT NULL AND length(s_detail) > 1000 THEN 'detail'
      WHEN s_quantity IS NOT NULL AND t_quantity IS NULL THEN 'quantity'
      WHEN s_invoice_date IS NOT NULL AND t_invoice_date IS NULL THEN 'invoice_date'
      WHEN s_unit_price IS NOT NULL AND t_unit_price IS NULL THEN 'unit_price'
      WHEN s_customer_id IS NOT NULL AND t_customer_id IS NULL THEN 'customer_id'
      WHEN s_country IS NOT NULL AND length(s_country) > 20 THEN 'country'
    END AS reason
  FROM typed
)
"""

_ACCEPTED = ACCEPTED_PURCHASES_SQL + r""", accepted AS (
  SELECT file_name, s_invoice_number AS invoice_number, s_stock_code AS stock_code, s_detail AS detail,
         t_quantity AS quantity, t_invoice_date AS invoice_date, t_unit_price AS unit_price,
         t_customer_id AS customer_id, s_country AS country,
         CAST(t_quantity AS DECIMAL(10,0)) * t_unit_price AS line_value,
         coalesce(starts_with(s_invoice_number, 'C'), false) AS cancelled
  FROM judged WHERE reason IS NULL
)
"""

INGESTED_PURCHASES_SQL = _ACCEPTED + """
SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country FROM accepted
"""

PURCHASE_REJECTS_SQL = ACCEPTED_PURCHASES_SQL + """
SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country, file_name, reason
FROM judged WHERE reason IS NOT NULL
"""

PURCHASE_LOAD_COUNTS_SQL = ACCEPTED_PURCHASES_SQL + """
SELECT count(*) AS source_rows, count(*) FILTER (WHERE reason IS NULL) AS loaded_rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows
FROM judged
"""

CUSTOMER_SPEND_SQL = _ACCEPTED + """
SELECT customer_id, CAST(sum(line_value) AS DECIMAL(18,5)) AS amount_spent
FROM accepted WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

INVOICE_TOTALS_SQL = _ACCEPTED + """
SELECT invoice_number, min(customer_id) AS customer_id, min(country) AS country,
       min(invoice_date) AS invoice_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_value) AS DECIMAL(29,3)) AS total, starts_with(invoice_number, 'C') AS cancelled
FROM accepted GROUP BY invoice_number
"""

SPEND_BY_COUNTRY_MONTH_SQL = _ACCEPTED + """
SELECT country, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CAST(sum(line_value) AS DECIMAL(29,3)) AS revenue, count(DISTINCT invoice_number) AS invoices,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT CASE WHEN starts_with(invoice_number, 'C') THEN invoice_number END) AS cancellations
FROM accepted WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_COUNTRY_SQL = _ACCEPTED + """
, per_product AS (
  SELECT country, stock_code, CAST(sum(line_value) AS DECIMAL(29,3)) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS units, min(detail) AS detail
  FROM accepted GROUP BY country, stock_code
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST, stock_code) AS INTEGER) AS rank
  FROM per_product
)
SELECT country, rank, stock_code, detail, revenue, units FROM ranked WHERE rank <= 10
"""

PRODUCT_RETURN_RATES_SQL = _ACCEPTED + """
, agg AS (
  SELECT stock_code, CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold,
         CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned
  FROM accepted WHERE quantity IS NOT NULL GROUP BY stock_code
)
SELECT stock_code, sold, returned, CASE WHEN sold <> 0 THEN returned / sold END AS return_rate FROM agg
"""

HOURLY_SALES_PROFILE_SQL = _ACCEPTED + """
SELECT CAST(isodow(invoice_date) AS INTEGER) AS weekday, CAST(hour(invoice_date) AS INTEGER) AS hour,
       CAST(sum(line_value) AS DECIMAL(29,3)) AS revenue, count(DISTINCT invoice_number) AS invoices
FROM accepted WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""

PRICE_VARIATION_PRODUCTS_SQL = _ACCEPTED + """
SELECT stock_code, count(DISTINCT unit_price) AS prices, min(unit_price) AS min_price,
       max(unit_price) AS max_price, count(*) AS lines
FROM accepted WHERE quantity > 0 AND unit_price IS NOT NULL
GROUP BY stock_code HAVING count(DISTINCT unit_price) >= 2
"""

CUSTOMER_RFM_SQL = _ACCEPTED + """
, agg AS (
  SELECT customer_id, max(invoice_date) FILTER (WHERE NOT cancelled) AS last_purchase,
         count(DISTINCT invoice_number) FILTER (WHERE NOT cancelled) AS frequency,
         CAST(sum(line_value) AS DECIMAL(29,3)) AS monetary
  FROM accepted WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, last_purchase,
       CAST(date_diff('day', CAST(last_purchase AS DATE), DATE '2024-01-01') AS INTEGER) AS recency_days,
       frequency, monetary
FROM agg
"""

COHORT_RETENTION_SQL = _ACCEPTED + """
, months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM accepted WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND NOT cancelled
), cohorts AS (
  SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
), active AS (
  SELECT c.cohort,
         CAST((year(m.month) - year(c.cohort)) * 12 + month(m.month) - month(c.cohort) AS INTEGER) AS months_since,
         count(*) AS active
  FROM months m JOIN cohorts c USING (customer_id) GROUP BY 1, 2
)
SELECT a.cohort, a.months_since, a.active, s.cohort_size, a.active / s.cohort_size AS retention
FROM active a JOIN sizes s USING (cohort)
"""

_BASKET_PAIRS_CTE = _ACCEPTED + """
, baskets AS (
  SELECT DISTINCT invoice_number, stock_code FROM accepted
  WHERE quantity > 0 AND NOT cancelled AND stock_code IS NOT NULL AND invoice_number IS NOT NULL
), support AS (
  SELECT stock_code, count(*) AS support FROM baskets GROUP BY stock_code
), pairs AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS invoices
  FROM baskets a JOIN baskets b ON a.invoice_number = b.invoice_number AND a.stock_code < b.stock_code
  GROUP BY 1, 2 HAVING count(*) >= 20
), counted AS (
  SELECT p.product_a, p.product_b, p.invoices, sa.support AS support_a, sb.support AS support_b,
         (SELECT count(DISTINCT invoice_number) FROM baskets) AS n
  FROM pairs p JOIN support sa ON sa.stock_code = p.product_a JOIN support sb ON sb.stock_code = p.product_b
)
"""

BASKET_PAIR_COUNTS_SQL = _BASKET_PAIRS_CTE + """
SELECT product_a, product_b, invoices, support_a, support_b,
       CAST(invoices * n AS DOUBLE) / (support_a * support_b) AS lift
FROM counted
"""

BASKET_RULES_SQL = _BASKET_PAIRS_CTE + """
SELECT product_a AS antecedent, product_b AS consequent, invoices,
       CAST(invoices AS DOUBLE) / support_a AS confidence,
       CAST(invoices * n AS DOUBLE) / (support_a * support_b) AS lift
FROM counted
UNION ALL
SELECT product_b, product_a, invoices, CAST(invoices AS DOUBLE) / support_b,
       CAST(invoices * n AS DOUBLE) / (support_a * support_b)
FROM counted
"""

CUSTOMER_SPEND_RANK_SQL = _ACCEPTED + """
, counts AS (
  SELECT customer_id, country, count(*) AS n FROM accepted WHERE customer_id IS NOT NULL GROUP BY 1, 2
), main AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS r FROM counts
  ) WHERE r = 1
), spend AS (
  SELECT customer_id, CAST(sum(line_value) AS DECIMAL(18,5)) AS spend
  FROM accepted WHERE customer_id IS NOT NULL GROUP BY customer_id
), base AS (
  SELECT m.country, m.customer_id, s.spend FROM main m JOIN spend s USING (customer_id)
)
SELECT country, customer_id,
       CAST(row_number() OVER (PARTITION BY country ORDER BY spend DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       spend,
       CASE WHEN sum(spend) OVER (PARTITION BY country) <> 0 THEN
         CAST(sum(spend) OVER (PARTITION BY country ORDER BY spend DESC NULLS LAST, customer_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(sum(spend) OVER (PARTITION BY country) AS DOUBLE) END AS cumulative_share
FROM base
"""

PURCHASE_FILE_REPORT_SQL = ACCEPTED_PURCHASES_SQL + """
, marked AS (
  SELECT *, reason IS NULL AS ok,
         reason IS NULL AND date_diff('day', CAST(t_invoice_date AS DATE),
             strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE) > 7 AS is_late
  FROM judged
), dup AS (
  SELECT file_name, count(*) AS lines, count(*) - count(DISTINCT (invoice_number, stock_code, detail, quantity,
         invoice_date, unit_price, customer_id, country, file_name)) AS repeats
  FROM user_purchase GROUP BY file_name
)
SELECT m.file_name, d.lines, d.repeats, count(*) FILTER (WHERE NOT ok) AS rejected,
       count(*) FILTER (WHERE is_late) AS late,
       min(t_invoice_date) FILTER (WHERE ok) AS first_invoice, max(t_invoice_date) FILTER (WHERE ok) AS last_invoice
FROM marked m JOIN dup d USING (file_name) GROUP BY m.file_name, d.lines, d.repeats
"""

INFER_PURCHASE_TYPES_SQL = """
WITH cells AS (
  UNPIVOT (SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country
           FROM user_purchase) ON COLUMNS(*) INTO NAME column_name VALUE v
), all_cols AS (
  SELECT unnest(['invoice_number','stock_code','detail','quantity','invoice_date','unit_price','customer_id','country']) AS column_name
), nulls AS (
  SELECT column_name, count(*) AS present,
    count(*) FILTER (WHERE NOT (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL)) AS not_int,
    count(*) FILTER (WHERE NOT (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) AS not_big,
    count(*) FILTER (WHERE NOT regexp_full_match(v, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_dbl
  FROM cells WHERE v <> '' GROUP BY column_name
), missing AS (
  SELECT a.column_name,
    (SELECT count(*) FROM user_purchase) - (SELECT count(*) FROM cells c WHERE c.column_name = a.column_name AND c.v <> '') AS nulls
  FROM all_cols a
)
SELECT m.column_name,
  CASE WHEN coalesce(n.present, 0) = 0 THEN 'string' WHEN n.not_int = 0 THEN 'int' WHEN n.not_big = 0 THEN 'bigint'
       WHEN n.not_dbl = 0 THEN 'double' ELSE 'string' END AS inferred_type,
  CAST(m.nulls AS BIGINT) AS nulls
FROM missing m LEFT JOIN nulls n USING (column_name)
"""

UPSERTED_PURCHASES_SQL = _ACCEPTED + """
SELECT file_name, invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country
FROM accepted
"""

DAILY_REVENUE_SQL = _ACCEPTED + """
SELECT CAST(invoice_date AS DATE) AS day, country, CAST(sum(line_value) AS DECIMAL(29,3)) AS revenue,
       count(*) AS lines
FROM accepted WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCT_LINES_SQL = """
WITH counts AS (
  SELECT stock_code, count(*) AS lines FROM user_purchase
  WHERE regexp_full_match(trim(quantity), '[+]?[0-9]+') AND TRY_CAST(trim(quantity) AS DECIMAL(38,0)) > 0
  GROUP BY stock_code
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, stock_code) AS INTEGER) AS rank, stock_code, lines
FROM counts QUALIFY rank <= 50
"""


def daily_revenue(purchases: DataFrame, *by: str) -> DataFrame:
    """Net revenue and line count per invoice day and country (and per ``by``, if given)."""
    return (
        purchases.filter(F.col("invoice_date").isNotNull())
        .groupBy(*by, F.to_date("invoice_date").alias("day"), "country")
        .agg(F.sum(_line_value()).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )

