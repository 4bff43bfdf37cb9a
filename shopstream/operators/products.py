"""What becomes of products: from views to purchases, and what to recommend to whom."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.vector_blocks import best
from shopstream.operators.alerts import CLICK_ITEM
from shopstream.operators.decode import DECODE_EVENT_SQL
from shopstream.operators.sales import SALE_DETAIL_SQL
from shopstream.operators.search import materialize
from shopstream.operators.sessions import ADD_CART

RECOMMENDED = 10
_CANDIDATES = pa.schema([("user_id", pa.string()), ("sku_id", pa.string()), ("score", pa.float64())])
# A buyer's products are paired in blocks of about this many.
BLOCK_PRODUCTS = 500
# Buyers and likenesses of products that one task brings together.
BLOCK_BUYERS = 50_000
BLOCK_LIKENESSES = 1_000_000
# Scores, and likenesses added to them, that a task holds at a time.
SLICE_CELLS = 2_000_000


def product_funnel(actions: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """Per day and product: distinct viewers, carters and buyers, viewers who bought, and sale rows.

    Repeated actions change nothing.  Both inputs are first reduced to one row
    per day, product and account, so one aggregate tells all the sets apart.
    """
    evid, no, none = F.col("evid"), F.lit(False), F.lit(0).cast("bigint")
    seen = actions.select(
        F.col("log_date").alias("date"), F.col("itemid").alias("product"), F.col("uid").alias("account"),
        F.coalesce(evid == CLICK_ITEM, no).alias("viewed"), F.coalesce(evid == ADD_CART, no).alias("carted"), no.alias("bought"), none.alias("sales"),
    )
    sold = sale_rows.select(
        F.col("dt").alias("date"), F.col("sku_id").alias("product"), F.col("user_id").alias("account"), no.alias("viewed"), no.alias("carted"), F.lit(True).alias("bought"), F.lit(1).cast("bigint").alias("sales")
    )
    flags = [F.bool_or(name).alias(name) for name in ("viewed", "carted", "bought")]
    each = seen.unionByName(sold).where("product is not null").groupBy("date", "product", "account").agg(*flags, F.sum("sales").alias("sales"))
    known = F.col("account").isNotNull()
    return each.groupBy("date", "product").agg(
        F.count_if(known & F.col("viewed")).alias("viewers"), F.count_if(known & F.col("carted")).alias("carters"), F.count_if(known & F.col("bought")).alias("buyers"),
        F.count_if(known & F.col("viewed") & F.col("bought")).alias("viewers_bought"), F.sum("sales").alias("sales"),
    )


def recommendations(
    sale_rows: DataFrame, k: int = RECOMMENDED, block_products: int = BLOCK_PRODUCTS, block_buyers: int = BLOCK_BUYERS, block_likenesses: int = BLOCK_LIKENESSES
) -> DataFrame:
    """The ``k`` products most often bought together with what a buyer has bought.

    Two products are alike by their common buyers over the root of both numbers
    of buyers; a candidate's score adds up its likeness to the buyer's products.
    Candidates rank by the score to six places, ties by product id.

    Blocks of buyers meet blocks of candidates.  A task adds up its scores in
    place and returns the best ones, so the many pairs of a buyer and a
    candidate are never sent anywhere.
    """
    bought = sale_rows.where("user_id is not null and sku_id is not null").select("user_id", "sku_id").distinct()
    likeness = materialize(_likeness(bought, block_products), "likeness")
    n_buyers = max(1, -(-bought.select("user_id").distinct().count() // block_buyers))
    n_candidates = max(1, -(-likeness.count() // block_likenesses))
    block = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["buyer_block", "candidate_block"]
    buyers = bought.withColumn("buyer_block", block("user_id", n_buyers)).withColumn("candidate_block", every(n_candidates))
    alike = likeness.withColumn("candidate_block", block("other", n_candidates)).withColumn("buyer_block", every(n_buyers))
    scores = buyers.groupBy(*key).cogroup(alike.groupBy(*key)).applyInArrow(lambda own, others: _best_candidates(own, others, k), "user_id string, sku_id string, score double")
    order = Window.partitionBy("user_id").orderBy(F.round("score", 6).desc(), "sku_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _best_candidates(bought: pa.Table, alike: pa.Table, k: int) -> pa.Table:
    """The ``k`` best new products of every buyer among the candidates of one block."""
    users, user = _numbered(bought["user_id"])
    products, product = _numbered(alike["sku_id"])
    candidates, candidate = _numbered(alike["other"])
    place = lambda names: pc.fill_null(pc.index_in(bought["sku_id"], pa.array(names, pa.string())), -1).to_numpy()
    known, own = place(products), place(candidates)
    order = np.lexsort((candidate, product))
    candidate, likeness = candidate[order], alike["likeness"].to_numpy()[order]
    first = np.searchsorted(product[order], np.arange(len(products) + 1))

    order = np.lexsort((known, user))
    user, known, own = user[order], known[order], own[order]
    # A purchase adds the likenesses of its product, which stand in one run.
    start = np.where(known >= 0, first[known], 0)
    length = np.where(known >= 0, first[known + 1] - start, 0)
    width, found = len(candidates), []
    step = max(1, SLICE_CELLS // max(1, width))
    for low in range(0, len(users) if width else 0, step):
        rows = min(step, len(users) - low)
        begin, end = np.searchsorted(user, [low, low + rows])
        scores = np.zeros(rows * width)
        part = np.cumsum(length[begin:end]) // SLICE_CELLS
        for cut in np.split(np.arange(begin, end), np.flatnonzero(np.diff(part)) + 1):
            n = length[cut]
            entry = np.arange(n.sum()) + np.repeat(start[cut] - np.cumsum(n) + n, n)
            scores += np.bincount(np.repeat((user[cut] - low) * width, n) + candidate[entry], likeness[entry], len(scores))
        scores = scores.reshape(rows, width)
        had = np.arange(begin, end)[own[begin:end] >= 0]
        scores[user[had] - low, own[had]] = 0
        row, column, _ = best(np.where(scores > 0, np.floor(scores * 1e6 + 0.5), -np.inf), k)
        found.append(pa.table({"user_id": users[low + row], "sku_id": candidates[column], "score": scores[row, column]}, _CANDIDATES))
    return pa.concat_tables(found) if found else _CANDIDATES.empty_table()


def _numbered(names: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names in order, and the number of each row's name."""
    coded = names.combine_chunks().dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist(), object)
    order = np.argsort(distinct)
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    return distinct[order], number[coded.indices.to_numpy(zero_copy_only=False)].astype(np.int64)


def _likeness(bought: DataFrame, block_products: int) -> DataFrame:
    """``sku_id, other, likeness`` for all products with a common buyer.

    A buyer's products are dealt into blocks, one for most buyers, and every
    block meets every other as a task of its own, so no buyer is left to one task.
    """
    blocks = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block_products).cast("int").alias("blocks"))
    own = F.pmod(F.hash("sku_id"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = bought.join(blocks, "user_id")
    left = dealt.select("user_id", "sku_id", own.alias("row"), every.alias("column"))
    right = dealt.select("user_id", F.col("sku_id").alias("other"), own.alias("column"), every.alias("row"))
    common = left.join(right, ["user_id", "row", "column"]).where("sku_id < other").groupBy("sku_id", "other").agg(F.count(F.lit(1)).alias("buyers"))
    buyers = bought.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    alike = common.join(buyers, "sku_id").join(buyers.select(F.col("sku_id").alias("other"), F.col("n").alias("other_n")), "other")
    alike = alike.select("sku_id", "other", (F.col("buyers") / F.sqrt(F.col("n") * F.col("other_n"))).alias("likeness"))
    return alike.union(alike.select("other", "sku_id", "likeness"))


# Result statements in DuckDB SQL.
PRODUCT_FUNNEL_SQL = f"""
WITH seen AS (
  SELECT log_date AS date, itemid AS product, uid AS account, evid = 'clickItem' AS viewed, evid = 'addCart' AS carted, false AS sold FROM ({DECODE_EVENT_SQL})
  UNION ALL SELECT dt, sku_id, user_id, false, false, true FROM ({SALE_DETAIL_SQL})
)
SELECT s.date, s.product, count(DISTINCT CASE WHEN viewed THEN account END) AS viewers, count(DISTINCT CASE WHEN carted THEN account END) AS carters,
  count(DISTINCT CASE WHEN sold THEN account END) AS buyers, count(DISTINCT CASE WHEN viewed AND b.buyer IS NOT NULL THEN account END) AS viewers_bought,
  count_if(sold) AS sales
FROM seen s LEFT JOIN (SELECT DISTINCT date, product, account AS buyer FROM seen WHERE sold) b ON b.date = s.date AND b.product = s.product AND b.buyer = s.account
WHERE s.product IS NOT NULL GROUP BY s.date, s.product
"""
RECOMMENDATION_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id, sku_id FROM ({SALE_DETAIL_SQL}) WHERE user_id IS NOT NULL AND sku_id IS NOT NULL),
buyers AS (SELECT sku_id, count(*) AS n FROM bought GROUP BY sku_id),
common AS (SELECT a.sku_id AS i, b.sku_id AS j, count(*) AS n FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.sku_id <> b.sku_id GROUP BY ALL),
scored AS (
  SELECT b.user_id, c.j AS sku_id, sum(c.n / sqrt(x.n * y.n)) AS score
  FROM bought b JOIN common c ON c.i = b.sku_id JOIN buyers x ON x.sku_id = c.i JOIN buyers y ON y.sku_id = c.j
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.user_id = b.user_id AND o.sku_id = c.j) GROUP BY ALL
)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, sku_id) AS INTEGER) AS rank FROM scored) WHERE rank <= 10
"""
