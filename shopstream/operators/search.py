"""Keyword search over the day's sale rows, with BM25 ranking and facets.

The search runs as one batch over every logged request.  Product names and
keywords are tokenised with the same rule; a request hits a sale row of its
day when they share a token.  Matches come from an equi-join on
``(day, token)`` between the distinct searches and the distinct product texts
of a day, which are an inverted index built by ``groupBy``.  The same join
carries the term frequencies BM25 needs, so scoring adds no second pass.
Counts and pages follow from the matches without listing every hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.text import TOKEN_PATTERN_RE2, clean_word, tokens
from shopstream.functions.time import parse_iso_date
from shopstream.session import scratch_path
from shopstream.operators.changes import DECODE_ORDER_LINE_SQL
from shopstream.operators.sales import SALE_DETAIL_SQL

# BM25 parameters.
K1 = 1.2
B = 0.75
# Scores are compared at this many decimals before ties go to the row id.
SCORE_DECIMALS = 6
# Facet buckets kept per request and facet.
FACET_TOP_K = 10
# Sale rows of one day and token that one task compares with the searches for it.
SPLIT_ROWS = 100_000
# Requests of one search that are matched as one row.
BUNDLE_REQUESTS = 100
# The gender code counted as male; everything else is the female remainder.
MALE = "M"

# Stat titles and option codes of the report service.
GENDER_TITLE = "gender"
AGE_TITLE = "age"


# ---- tokens ------------------------------------------------------------------


def sku_tokens(names: DataFrame) -> DataFrame:
    """One row per distinct non-null ``sku_name`` with its tokens.

    Names are made distinct before tokenising, so each name is scanned once.
    """
    distinct = names.where(F.col("sku_name").isNotNull()).select("sku_name").distinct()
    return distinct.select("sku_name", tokens(F.col("sku_name")).alias("tokens"))


def dictionary_words(words: DataFrame) -> DataFrame:
    """Dictionary words trimmed, lower-cased, non-empty and distinct."""
    cleaned = words.select(clean_word(F.col("word")).alias("word"))
    return cleaned.where(F.col("word") != "").distinct()


def words_in_text(texts: DataFrame, text_col: str, words: DataFrame) -> DataFrame:
    """``(text, word)`` for every dictionary word inside the lower-cased text.

    Joins the text's substrings of every dictionary word length with the
    words, so a dictionary of any size is matched alike.  Only the distinct
    word lengths come to the driver.
    """
    lowered = texts.select(F.col(text_col), F.lower(F.col(text_col)).alias("_low"))
    lengths = [r["n"] for r in words.select(F.length("word").alias("n")).distinct().collect()]
    def substrings(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length("_low") - F.lit(n - 1))
        return F.when(F.length("_low") >= n, F.transform(starts, lambda i: F.substring(F.col("_low"), i, n))).otherwise(
            F.array().cast("array<string>")
        )

    pieces = F.flatten(F.array(F.array().cast("array<string>"), *[substrings(n) for n in lengths]))
    subs = lowered.select(text_col, F.explode(F.array_distinct(pieces)).alias("word"))
    return subs.join(words, "word").select(text_col, "word")


def dictionary_hits_terms(requests: DataFrame, words: DataFrame) -> DataFrame:
    """Query terms of each request with dictionary words found in its keyword."""
    keywords = requests.where(F.col("keyword").isNotNull()).select("keyword").distinct()
    expanded = with_dictionary(keywords.select("keyword", tokens(F.col("keyword")).alias("tokens")), "keyword", words)
    return query_terms(requests.join(expanded, "keyword"), F.col("tokens"))


def dictionary_documents(sale_rows: DataFrame, words: DataFrame) -> DataFrame:
    """Search documents whose tokens include the dictionary words of their name."""
    names = with_dictionary(sku_tokens(sale_rows), "sku_name", words)
    return documents(sale_rows.join(names, "sku_name", "left"), F.col("tokens"))


def with_dictionary(tokenised: DataFrame, text_col: str, words: DataFrame) -> DataFrame:
    """Tokens plus every dictionary word found in the text, sorted and distinct."""
    found = words_in_text(tokenised.select(text_col).distinct(), text_col, words)
    extra = found.groupBy(text_col).agg(F.collect_set("word").alias("_extra"))
    joined = tokenised.join(extra, text_col, "left")
    merged = F.array_sort(F.array_distinct(F.concat(F.coalesce("tokens", F.array().cast("array<string>")), F.coalesce("_extra", F.array().cast("array<string>")))))
    return joined.select(*[c for c in tokenised.columns if c != "tokens"], merged.alias("tokens"))


# ---- requests and documents --------------------------------------------------


def requests_once(requests: DataFrame) -> DataFrame:
    """Each logged request once, with its day parsed from ``dt``.

    A retried request repeats the whole row, so whole-row ``distinct`` keeps
    one copy with a hash aggregate.
    """
    once = requests.distinct()
    return once.select("request_id", "dt", "keyword", "startpage", "size", parse_iso_date(F.col("dt")).alias("day"))


def query_terms(requests: DataFrame, token_col: Column | None = None) -> DataFrame:
    """``(request_id, day, token)``: the distinct tokens of each request."""
    toks = token_col if token_col is not None else tokens(F.col("keyword"))
    return requests.where(F.col("day").isNotNull()).select(
        "request_id", "day", F.explode(F.array_distinct(toks)).alias("token")
    )


def documents(sale_rows: DataFrame, token_col: Column | None = None) -> DataFrame:
    """Sale rows as search documents: every sale column plus tokens and length."""
    toks = token_col if token_col is not None else tokens(F.col("sku_name"))
    keep = [c for c in sale_rows.columns if c != "tokens"]
    return sale_rows.select(*keep, toks.alias("tokens")).select("*", F.coalesce(F.size("tokens"), F.lit(0)).alias("dl"))


def materialize(df: DataFrame, name: str = "search-documents") -> DataFrame:
    """Write a frame once as Parquet below the checkpoint root and read it back.

    The search plans use the tokenised sale rows in several branches that
    prune different columns, so Spark cannot reuse one exchange for them.
    A written table is computed once, survives the loss of an executor,
    cuts the lineage of every later branch, and lets each branch read only
    the columns it needs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def term_table(docs: DataFrame) -> DataFrame:
    """Inverted index: one row per document and token with its frequency, made without a shuffle."""
    placed = docs.select("order_detail_id", "dt", "dl", "user_age", "user_gender", "tokens", F.explode(F.array_distinct("tokens")).alias("token"))
    return placed.select("*", F.expr("size(filter(tokens, t -> t = token))").alias("tf")).drop("tokens")


def token_counts(index: DataFrame) -> DataFrame:
    """Per day and token: the number of documents that hold it."""
    return index.groupBy("dt", "token").agg(F.count(F.lit(1)).alias("df"))


def day_stats(docs: DataFrame) -> DataFrame:
    """Per day: number of documents and their mean token count."""
    return docs.groupBy("dt").agg(F.count(F.lit(1)).alias("docs"), F.avg("dl").alias("avg_len"))


def term_stats(docs: DataFrame) -> DataFrame:
    """Per day and token: documents containing it, day size and mean length."""
    return token_counts(term_table(docs)).join(day_stats(docs), "dt").select("dt", "token", "df", "docs", "avg_len")


# ---- hits, scores and ranks ----------------------------------------------------


def _meetings(terms: DataFrame, index: DataFrame, counts: DataFrame, split_rows: int, row_id: str = "order_detail_id") -> DataFrame:
    """Each query term with every row of the index that holds the token on its day.

    ``terms`` already carry the token's document count ``df``.  A token of more
    than ``split_rows`` documents is dealt out in pieces, and its searches go to
    all of them, so neither a common word nor a popular search fills one task.
    """
    pieces = F.ceil(F.col("df") / split_rows).cast("int")
    common = counts.where(F.col("df") > split_rows).select("dt", "token", pieces.alias("pieces"))
    piece = F.pmod(F.hash(row_id), F.coalesce("pieces", F.lit(1))).alias("piece")
    dealt = index.join(common, ["dt", "token"], "left").select(*index.columns, piece)
    asked = terms.withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
    return asked.join(dealt, ["dt", "token", "piece"])


def _counted_terms(requests: DataFrame, counts: DataFrame, terms: DataFrame | None) -> DataFrame:
    """The requests' terms that any document of their day holds, with the document count."""
    asked = terms if terms is not None else query_terms(requests)
    return asked.select("request_id", F.col("day").alias("dt"), "token").join(counts, ["dt", "token"])


class Matches:
    """Which searches meet which product texts, from which hits, counts and pages follow.

    Requests of one day with the same terms are one search, and sale rows of one
    day with the same tokens are one title.  Searches are compared with titles,
    so the many sale rows of a product are neither matched nor scored one by one.
    ``terms`` are the requests' query terms; by default the keyword tokens.
    """

    def __init__(self, requests: DataFrame, docs: DataFrame, terms: DataFrame | None = None, split_rows: int = SPLIT_ROWS) -> None:
        self._docs, self._split_rows = docs, split_rows
        asked = terms if terms is not None else query_terms(requests)
        words = asked.groupBy("request_id", F.col("day").alias("dt")).agg(F.array_sort(F.collect_set("token")).alias("words"))
        self._searches = _numbered(words.select("dt", "words").distinct(), "search_id")
        #: ``request_id, search_id``.
        self.requests = words.join(self._searches, ["dt", "words"]).select("request_id", "search_id")
        same = docs.where(F.col("dl") > 0).groupBy("dt", "tokens", "dl")
        self._titles = _numbered(same.agg(F.count(F.lit(1)).alias("rows"), F.min("order_detail_id").alias("first_row")), "title_id")
        #: ``search_id, title_id, rows, first_row, score``: BM25 is the same for all ``rows`` sale rows of a title.
        self.titles = self._met(self._searches, "search_id").groupBy("search_id", "title_id").agg(F.first("rows").alias("rows"), F.first("first_row").alias("first_row"), F.sum("part").alias("score"))

    def _met(self, searches: DataFrame, name: str) -> DataFrame:
        """``name`` of each search with every title that holds one of its words, and the word's ``part`` of the score."""
        index = self._titles.select("*", F.explode(F.array_distinct("tokens")).alias("token")).select("*", F.expr("size(filter(tokens, t -> t = token))").alias("tf")).drop("tokens")
        counts = index.groupBy("dt", "token").agg(F.sum("rows").alias("df"))
        weighed = searches.select(name, "dt", F.explode("words").alias("token")).join(counts, ["dt", "token"]).join(day_stats(self._docs), "dt")
        idf = F.log(F.lit(1.0) + (F.col("docs") - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
        norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / F.col("avg_len"))
        part = idf * F.col("tf") * F.lit(K1 + 1) / (F.col("tf") + norm)
        met = _meetings(weighed, index, counts, self._split_rows, "title_id")
        return met.select(name, "title_id", "rows", "first_row", part.alias("part"))

    def _in_pieces(self, titles: DataFrame) -> DataFrame:
        """Titles once for each ``piece`` of their sale rows; a title of many rows is dealt out as a common token is."""
        return titles.withColumn("piece", F.explode(F.sequence(F.lit(0), self._pieces() - 1)))

    def _pieces(self) -> Column:
        return F.ceil(F.col("rows") / self._split_rows).cast("int")

    def _sale_rows(self) -> DataFrame:
        """Every sale row with its title and the piece of the title that it lies in."""
        rows = self._docs.join(self._titles.select("dt", "tokens", "title_id", "rows"), ["dt", "tokens"])
        return rows.select("title_id", F.pmod(F.hash("order_detail_id"), self._pieces()).alias("piece"), "order_detail_id", "user_age", "user_gender")

    def _bundles(self) -> DataFrame:
        """The searches with the ids of their requests, a popular search once for every ``BUNDLE_REQUESTS`` or so."""
        sizes = self.requests.groupBy("search_id").agg(F.ceil(F.count(F.lit(1)) / BUNDLE_REQUESTS).cast("int").alias("bundles"))
        bundle = F.pmod(F.hash("request_id"), F.col("bundles")).alias("bundle")
        ids = self.requests.join(sizes, "search_id").groupBy("search_id", bundle).agg(F.collect_list("request_id").alias("request_ids"))
        return self._searches.join(ids, "search_id")

    def hits(self) -> DataFrame:
        """Every hit with its score and the buyer facets of the sale row.

        Requests go with their search to the titles, where words of one title are
        added up and its sale rows listed.  So only the words met are shuffled,
        once, and the hits leave the last join as they are.
        """
        asked = self._in_pieces(self._met(self._bundles(), "request_ids")).select("title_id", "piece", "request_ids", "part")
        found = asked.repartition("title_id", "piece").groupBy("title_id", "piece", "request_ids").agg(F.sum("part").alias("score"))
        listed = found.join(self._sale_rows(), ["title_id", "piece"])
        return listed.select(F.explode("request_ids").alias("request_id"), "order_detail_id", "user_age", "user_gender", "score")

    def ranked(self) -> DataFrame:
        """Every hit with its score and rank, as ``ranked`` gives them.

        A search is ranked once for all its requests, which join it where it was
        ranked.  One search has at most the sale rows of one day.
        """
        order = Window.partitionBy("search_id").orderBy(F.round("score", SCORE_DECIMALS).desc(), "order_detail_id")
        titles = self._in_pieces(self.titles.select("search_id", "title_id", "rows", "score"))
        listed = titles.join(self._sale_rows(), ["title_id", "piece"]).select("search_id", "order_detail_id", "score")
        return listed.withColumn("rank", F.row_number().over(order)).join(self.requests, "search_id").select("request_id", "order_detail_id", "score", "rank")

    def counts(self, *facets: str) -> DataFrame:
        """The number of ``hits`` of every request for each combination of the documents' columns ``facets``."""
        if facets:
            each = self._docs.groupBy("dt", "tokens", *facets).agg(F.count(F.lit(1)).alias("hits"))
            each = each.join(self._titles.select("dt", "tokens", "title_id"), ["dt", "tokens"]).select("title_id", *facets, "hits")
            met = self.titles.select("search_id", "title_id").join(each, "title_id")
        else:
            met = self.titles.select("search_id", F.col("rows").alias("hits"))
        return met.groupBy("search_id", *facets).agg(F.sum("hits").alias("hits")).join(self.requests, "search_id").select("request_id", *facets, "hits")

    def pages(self, requests: DataFrame) -> DataFrame:
        """The requested page of every request's hits, ranked as ``ranked`` does.

        Titles of one rounded score form a level, whose sale rows rank by id.  Only
        levels that a page reaches are opened, and of these only sale rows that
        can stand within the places asked for.
        """
        titles = materialize(self.titles.withColumn("level", F.round("score", SCORE_DECIMALS)), "matched-titles")
        higher = Window.partitionBy("search_id").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
        levels = titles.groupBy("search_id", "level").agg(F.sum("rows").alias("rows"))
        levels = levels.withColumn("before", F.coalesce(F.sum("rows").over(higher), F.lit(0)))
        first = (F.col("startpage").cast("bigint") - 1) * F.col("size")
        asked = requests.select("request_id", first.alias("lo"), (first + F.col("size")).alias("hi")).join(self.requests, "request_id")
        reached = levels.join(asked, "search_id").where("before < hi and before + rows > lo and lo < hi")
        wanted = reached.groupBy("search_id", "level", "before").agg(F.max(F.col("hi") - F.col("before")).alias("places"))
        # A sale row stands behind the first rows of all titles before its own and behind the earlier rows of its own.
        title_order = Window.partitionBy("search_id", "level").orderBy("first_row", "title_id")
        opened = titles.join(wanted, ["search_id", "level"]).withColumn("most", F.col("places") - F.row_number().over(title_order) + 1).where("most > 0")
        rows = self._docs.join(self._titles.select("dt", "tokens", "title_id"), ["dt", "tokens"]).select(
            "title_id", "order_detail_id", F.row_number().over(Window.partitionBy("title_id").orderBy("order_detail_id")).alias("place")
        )
        found = opened.select("search_id", "level", "before", "title_id", "most").join(rows, "title_id").where("place <= most")
        place = F.row_number().over(Window.partitionBy("search_id", "level").orderBy("order_detail_id"))
        placed = found.select("search_id", "order_detail_id", (place + F.col("before")).cast("int").alias("rank"))
        return placed.join(asked, "search_id").where("rank > lo and rank <= hi").select("request_id", "rank", "order_detail_id")


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """Rows with a number each; stored, since the numbers differ when rows are computed again."""
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()), name.replace("_", "-"))


def hits(requests: DataFrame, docs: DataFrame, terms: DataFrame | None = None, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Every hit with the buyer facets of the sale row, without a score."""
    return Matches(requests, docs, terms, split_rows).hits().drop("score")


def scored_hits(requests: DataFrame, docs: DataFrame, terms: DataFrame | None = None, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """As ``hits``, with the BM25 score."""
    return Matches(requests, docs, terms, split_rows).hits()


def ranked(hits: DataFrame) -> DataFrame:
    """Hits ranked per request: score rounded to six places, then row id.

    The hits are stored, since range partitioning reads them twice, then laid out
    in rank order over range partitions and stored again.  A hit's rank is its place within its partition plus the hits
    of its request in earlier ones, so no task ever sorts all hits of a popular request.
    """
    order = [F.round("score", SCORE_DECIMALS).desc(), F.col("order_detail_id").asc()]
    laid = materialize(materialize(hits, "scored-hits").repartitionByRange("request_id", *order).withColumn("_part", F.spark_partition_id()), "ranked-hits")
    earlier = Window.partitionBy("request_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = laid.groupBy("request_id", "_part").agg(F.count(F.lit(1)).alias("_hits"))
    before = counts.select("request_id", "_part", F.coalesce(F.sum("_hits").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("request_id", "_part").orderBy(*order))
    placed = laid.withColumn("_place", place).join(before, ["request_id", "_part"])
    return placed.select(*hits.columns, (F.col("_place") + F.col("_before")).cast("int").alias("rank"))


def page(ranked_hits: DataFrame, requests: DataFrame) -> DataFrame:
    """The requested page of each request's ranked hits."""
    req = requests.select("request_id", "startpage", "size")
    lo = (F.col("startpage").cast("bigint") - 1) * F.col("size")
    hi = F.col("startpage").cast("bigint") * F.col("size")
    return (
        ranked_hits.join(req, "request_id")
        .where((F.col("rank") > lo) & (F.col("rank") <= hi))
        .select("request_id", "rank", "order_detail_id")
    )


# ---- counts, facets and shares ------------------------------------------------


def _times(hits: DataFrame) -> Column:
    """How many hits a row stands for: its ``hits`` if they are counted already, else one."""
    return F.col("hits") if "hits" in hits.columns else F.lit(1)


def search_total(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Hit count of every request, 0 when it has none."""
    counts = hits.groupBy("request_id").agg(F.sum(_times(hits)).alias("total"))
    return requests.select("request_id").join(counts, "request_id", "left").select(
        "request_id", F.coalesce("total", F.lit(0)).alias("total")
    )


def zero_hit_searches(totals: DataFrame, requests: DataFrame) -> DataFrame:
    """Logged searches without a hit, counted per searched day and keyword."""
    none = totals.where(F.col("total") == 0).select("request_id")
    return (
        requests.join(none, "request_id", "left_semi")
        .groupBy("dt", "keyword")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def facet_age(hits: DataFrame) -> DataFrame:
    """Hits per request and buyer age."""
    return hits.groupBy("request_id", "user_age").agg(F.sum(_times(hits)).alias("hits"))


def facet_gender(hits: DataFrame) -> DataFrame:
    """Hits per request and stored buyer gender; NULL gender gets no bucket."""
    return hits.where(F.col("user_gender").isNotNull()).groupBy("request_id", "user_gender").agg(F.sum(_times(hits)).alias("hits"))


def percent(part: Column, total: Column) -> Column:
    """One-decimal percentage with half-up rounding; 0 when total is 0."""
    return F.coalesce(F.floor(F.try_divide(part * F.lit(1000.0), total) + F.lit(0.5)) / F.lit(10.0), F.lit(0.0))


def remainder(*shares: Column) -> Column:
    """What is left of 100, rounded to a whole number."""
    rest = F.lit(100.0)
    for s in shares:
        rest = rest - s
    return F.floor(rest + F.lit(0.5)).cast("double")


def in_share_bands(docs: DataFrame) -> DataFrame:
    """Documents whose age and gender are replaced by one value for all that ``share_counts`` does not tell apart."""
    band = F.when(F.col("user_age") < 20, 0).when(F.col("user_age") > 30, 31).otherwise(20)
    return docs.withColumns({"user_age": band, "user_gender": F.when(F.col("user_gender") == MALE, MALE)})


def share_counts(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: hit count and the counts behind the age and gender shares."""
    which = lambda condition: F.sum(F.when(condition, _times(hits)).otherwise(0))
    counts = hits.groupBy("request_id").agg(
        F.sum(_times(hits)).alias("total"),
        which(F.col("user_age") < 20).alias("n_under_20"),
        which(F.col("user_age") > 30).alias("n_over_30"),
        which(F.col("user_gender") == F.lit(MALE)).alias("n_male"),
    )
    zero = F.lit(0).cast("bigint")
    return requests.select("request_id").join(counts, "request_id", "left").select(
        "request_id",
        *[F.coalesce(c, zero).alias(c) for c in ("total", "n_under_20", "n_over_30", "n_male")],
    )


def share_age(counts: DataFrame) -> DataFrame:
    """Age shares: under 20 and over 30 to one decimal, the middle as remainder."""
    under = percent(F.col("n_under_20"), F.col("total"))
    over = percent(F.col("n_over_30"), F.col("total"))
    return counts.select(
        "request_id", "total", "n_under_20", "n_over_30",
        under.alias("under_20"), over.alias("over_30"), remainder(under, over).alias("age_20_to_30"),
    )


def share_gender(counts: DataFrame) -> DataFrame:
    """Male share to one decimal and female as the whole-number remainder."""
    male = percent(F.col("n_male"), F.col("total"))
    return counts.select("request_id", "total", "n_male", male.alias("male"), remainder(male).alias("female"))


def facet_top_k(hits: DataFrame, k: int = FACET_TOP_K) -> DataFrame:
    """The ``k`` most frequent age and gender buckets of each request, from one pass over its hits.

    Ties go to the lower age or the first gender; an unknown gender gets no bucket.
    """
    pairs = hits.groupBy("request_id", "user_age", "user_gender").agg(F.sum(_times(hits)).alias("hits"))
    no_text = F.lit(None).cast("string")
    age = F.struct(F.lit("age").alias("facet"), F.col("user_age").cast("string").alias("value"), F.col("user_age").alias("_num"), no_text.alias("_text"))
    gender = F.struct(F.lit("gender").alias("facet"), F.col("user_gender").alias("value"), F.lit(None).cast("int").alias("_num"), F.col("user_gender").alias("_text"))
    both = pairs.select("request_id", "hits", F.inline(F.array(age, gender))).where("facet = 'age' or value is not null")
    buckets = both.groupBy("request_id", "facet", "value", "_num", "_text").agg(F.sum("hits").alias("hits"))
    order = Window.partitionBy("request_id", "facet").orderBy(F.col("hits").desc(), F.col("_num").asc(), F.col("_text").asc())
    return (
        buckets.select("*", F.row_number().over(order).alias("position"))
        .where(F.col("position") <= k)
        .select("request_id", "facet", "position", "value", "hits")
    )


# ---- answers ----------------------------------------------------------------------


def search_answers(requests: DataFrame, counts: DataFrame, page_rows: DataFrame) -> DataFrame:
    """One row per request: hit count, shares and the ids of its page in rank order.

    A page holds at most ``size`` rows (100 at most on the dashboard), so
    collecting it per request is bounded.
    """
    ages = share_age(counts)
    genders = share_gender(counts).select("request_id", "male", "female")
    ids = page_rows.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "order_detail_id"))), lambda x: x["order_detail_id"]).alias("page_ids")
    )
    return (
        requests.select("request_id", "dt", "keyword", "startpage", "size")
        .join(ages.select("request_id", "total", "under_20", "over_30", "age_20_to_30"), "request_id", "left")
        .join(genders, "request_id", "left")
        .join(ids, "request_id", "left")
        .select(
            "request_id", "dt", "keyword", "startpage", "size", "total", "under_20", "over_30", "age_20_to_30", "male", "female",
            F.coalesce("page_ids", F.array().cast("array<string>")).alias("page_ids"),
        )
    )


def report_documents(answers: DataFrame, page_rows: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """Each answer as the JSON document the report service returns.

    ``{"total", "stat": [gender options, age options], "detail": [sale rows]}``
    with option codes ``male``, ``female``, ``under_20``, ``over_30`` and
    ``20_to_30``; callers attach display labels.
    """
    detail = (
        page_rows.join(sale_rows, "order_detail_id")
        .groupBy("request_id")
        .agg(F.array_sort(F.collect_list(F.struct("rank", F.struct(*[F.col(c) for c in sale_rows.columns]).alias("row")))).alias("_d"))
        .select("request_id", F.transform("_d", lambda x: x["row"]).alias("detail"))
    )

    def option(name: str, col: str) -> Column:
        return F.struct(F.lit(name).alias("name"), F.col(col).alias("value"))

    stat = F.array(
        F.struct(F.lit(GENDER_TITLE).alias("title"), F.array(option("male", "male"), option("female", "female")).alias("options")),
        F.struct(
            F.lit(AGE_TITLE).alias("title"),
            F.array(option("under_20", "under_20"), option("over_30", "over_30"), option("20_to_30", "age_20_to_30")).alias("options"),
        ),
    )
    joined = answers.join(detail, "request_id", "left")
    doc = F.struct(
        F.col("total"), stat.alias("stat"), F.coalesce("detail", F.array().cast(detail.schema["detail"].dataType)).alias("detail")
    )
    return joined.select("request_id", F.to_json(doc).alias("json"))


# ---- result statements in DuckDB SQL ------------------------------------------------------------

class _Tokens:
    """``regexp_extract_all`` call of the token rule on a DuckDB column."""

    @staticmethod
    def format(x: str) -> str:
        return f"regexp_extract_all(lower({x}), '{TOKEN_PATTERN_RE2}')"


_TOK = _Tokens
SKU_TOKENS_SQL = f"""
SELECT sku_name, {_TOK.format(x='sku_name')} AS tokens
FROM (SELECT DISTINCT sku_name FROM ({DECODE_ORDER_LINE_SQL}) WHERE sku_name IS NOT NULL)
"""
_REQ_SQL = """
SELECT DISTINCT request_id, dt, keyword, startpage, size,
  CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS day
FROM search_request
"""
_SCORED_SQL = f"""
WITH s AS ({SALE_DETAIL_SQL}),
docs AS (SELECT order_detail_id, dt, user_age, user_gender, {_TOK.format(x='sku_name')} AS toks FROM s),
stats AS (SELECT dt, count(*) AS n, avg(coalesce(len(toks), 0)) AS avgdl FROM docs GROUP BY dt),
terms AS (SELECT order_detail_id, dt, user_age, user_gender, coalesce(len(toks), 0) AS dl, unnest(toks) AS token FROM docs),
tf AS (SELECT order_detail_id, dt, user_age, user_gender, dl, token, count(*) AS tf FROM terms GROUP BY ALL),
df AS (SELECT dt, token, count(*) AS df FROM tf GROUP BY ALL),
req AS ({_REQ_SQL}),
qt AS (SELECT DISTINCT request_id, day, unnest({_TOK.format(x='keyword')}) AS token FROM req WHERE day IS NOT NULL)
SELECT qt.request_id, tf.order_detail_id, tf.user_age, tf.user_gender,
  sum(ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
      / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / stats.avgdl))) AS score
FROM qt JOIN tf ON tf.dt = qt.day AND tf.token = qt.token
JOIN df ON df.dt = tf.dt AND df.token = tf.token JOIN stats ON stats.dt = tf.dt
GROUP BY ALL
"""
KEYWORD_HITS_SQL = f"SELECT request_id, order_detail_id FROM ({_SCORED_SQL})"
SEARCH_RANK_SQL = f"""
SELECT request_id, order_detail_id, score,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, order_detail_id) AS INTEGER) AS rank
FROM ({_SCORED_SQL})
"""
SEARCH_PAGE_SQL = f"""
SELECT r.request_id, r.rank, r.order_detail_id FROM ({SEARCH_RANK_SQL}) r JOIN ({_REQ_SQL}) q USING (request_id)
WHERE r.rank > (q.startpage - 1) * q.size AND r.rank <= q.startpage * q.size
"""
SEARCH_TOTAL_SQL = f"""
SELECT q.request_id, count(h.order_detail_id) AS total
FROM ({_REQ_SQL}) q LEFT JOIN ({_SCORED_SQL}) h USING (request_id) GROUP BY q.request_id
"""
FACET_AGE_SQL = f"SELECT request_id, user_age, count(*) AS hits FROM ({_SCORED_SQL}) GROUP BY ALL"
FACET_GENDER_SQL = f"SELECT request_id, user_gender, count(*) AS hits FROM ({_SCORED_SQL}) WHERE user_gender IS NOT NULL GROUP BY ALL"
_COUNTS_SQL = f"""
SELECT q.request_id, count(h.order_detail_id) AS total,
  count(*) FILTER (WHERE h.user_age < 20) AS n_under_20, count(*) FILTER (WHERE h.user_age > 30) AS n_over_30,
  count(*) FILTER (WHERE h.user_gender = 'M') AS n_male
FROM ({_REQ_SQL}) q LEFT JOIN ({_SCORED_SQL}) h USING (request_id) GROUP BY q.request_id
"""
SHARE_AGE_SQL = f"""
SELECT request_id, total, n_under_20, n_over_30, u AS under_20, o AS over_30, floor(100 - u - o + 0.5) AS age_20_to_30 FROM (
  SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE floor(n_under_20 * 1000.0 / total + 0.5) / 10 END AS u,
            CASE WHEN total = 0 THEN 0.0 ELSE floor(n_over_30 * 1000.0 / total + 0.5) / 10 END AS o
  FROM ({_COUNTS_SQL}))
"""
SHARE_GENDER_SQL = f"""
SELECT request_id, total, n_male, m AS male, floor(100 - m + 0.5) AS female FROM (
  SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE floor(n_male * 1000.0 / total + 0.5) / 10 END AS m FROM ({_COUNTS_SQL}))
"""
FACET_TOP_K_SQL = f"""
SELECT request_id, facet, CAST(position AS INTEGER) AS position, value, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id, facet ORDER BY hits DESC, num, txt) AS position FROM (
    SELECT request_id, 'age' AS facet, CAST(user_age AS VARCHAR) AS value, hits, user_age AS num, NULL AS txt FROM ({FACET_AGE_SQL})
    UNION ALL
    SELECT request_id, 'gender', user_gender, hits, NULL, user_gender FROM ({FACET_GENDER_SQL})
  )
) WHERE position <= 10
"""
TERM_STATS_SQL = f"""
WITH s AS ({SALE_DETAIL_SQL}),
docs AS (SELECT order_detail_id, dt, {_TOK.format(x='sku_name')} AS toks FROM s),
stats AS (SELECT dt, count(*) AS docs, avg(coalesce(len(toks), 0)) AS avg_len FROM docs GROUP BY dt),
pairs AS (SELECT DISTINCT order_detail_id, dt, unnest(toks) AS token FROM docs)
SELECT dt, token, count(*) AS df, any_value(docs) AS docs, any_value(avg_len) AS avg_len
FROM pairs JOIN stats USING (dt) GROUP BY dt, token
"""
SEARCH_BATCH_JOB_SQL = f"""
SELECT q.request_id, q.dt, q.keyword, q.startpage, q.size, a.total, a.under_20, a.over_30, a.age_20_to_30, g.male, g.female,
  coalesce((SELECT list(p.order_detail_id ORDER BY p.rank) FROM ({SEARCH_PAGE_SQL}) p WHERE p.request_id = q.request_id), []) AS page_ids
FROM ({_REQ_SQL}) q JOIN ({SHARE_AGE_SQL}) a USING (request_id) JOIN ({SHARE_GENDER_SQL}) g USING (request_id)
"""
_WORDS_SQL = """
SELECT DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS w FROM search_dict
WHERE lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) <> ''
"""
DICTIONARY_TOKENS_SQL = f"""
WITH w AS ({_WORDS_SQL}), t AS ({SKU_TOKENS_SQL})
SELECT sku_name, list_sort(list_distinct(list_concat(tokens,
  coalesce((SELECT list(w) FROM w WHERE contains(lower(t.sku_name), w.w)), [])))) AS tokens
FROM t
"""
KEYWORD_HITS_DICT_SQL = f"""
WITH w AS ({_WORDS_SQL}), dt AS ({DICTIONARY_TOKENS_SQL}), s AS ({SALE_DETAIL_SQL}),
req AS ({_REQ_SQL}),
kw AS (
  SELECT request_id, day, list_concat({_TOK.format(x='keyword')},
    coalesce((SELECT list(w) FROM w WHERE contains(lower(req.keyword), w.w)), [])) AS toks
  FROM req WHERE day IS NOT NULL AND keyword IS NOT NULL
),
qt AS (SELECT DISTINCT request_id, day, unnest(toks) AS token FROM kw),
docs AS (SELECT DISTINCT s.order_detail_id, s.dt, unnest(dt.tokens) AS token FROM s JOIN dt USING (sku_name))
SELECT DISTINCT qt.request_id, docs.order_detail_id FROM qt JOIN docs ON docs.dt = qt.day AND docs.token = qt.token
"""
SEARCH_ZERO_HITS_SQL = f"""
SELECT q.dt, q.keyword, count(*) AS requests
FROM ({_REQ_SQL}) q JOIN ({SEARCH_TOTAL_SQL}) t USING (request_id) WHERE t.total = 0
GROUP BY q.dt, q.keyword
"""
