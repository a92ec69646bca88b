"""Web crawl processing: resolve not-modified revisit records in WARC archives and extract article text."""

import re
from collections import Counter
from collections.abc import Collection, Sequence
from functools import reduce
from html.parser import HTMLParser
from itertools import chain, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from foldwright.llm import limit_arrow_batch_size
from foldwright.sources.storage import ensure_checkpoint_dir, new_run_folder

BLANK_LINE = "\r\n\r\n"
URL_PATTERN = r"^\s*<?([A-Za-z][\w+.-]*)://(?:[^/?#]*@)?([^/?#\s>]+)([^?#>]*?)(?:\?([^#>]*?))?(?:#.*?)?>?\s*$"
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"

# Headers of a 304 response that must not overwrite stored ones (RFC 9111, 3.1 and 3.2): hop-by-hop headers and
# those that describe the stored payload.
PRESERVED_HEADERS = (
    *(
        "connection",
        "keep-alive",
        "proxy-connection",
        "te",
        "trailer",
        "transfer-encoding",
        "upgrade",
    ),
    *("proxy-authenticate", "proxy-authentication-info", "proxy-authorization"),
    *(
        "content-encoding",
        "content-length",
        "content-md5",
        "content-range",
        "content-type",
    ),
)

# A response with more than REVISITS_PER_COPY revisits is salted across several tasks. At most HOT_RESPONSES hot keys
# are broadcast, so any response beyond that limit accounts for at most 1 / HOT_RESPONSES of all revisits.
REVISITS_PER_COPY = 32
HOT_RESPONSES = 100_000

# Maximum size, in 64-bit words, of the Bloom filter of referenced responses, regardless of archive size.
BLOOM_FILTER_WORDS = 2**21

# Function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all an and are as at be been but by can for from had has have he her his i if in is it its more no
    not of on one or our she so than that the their there they this to was we were what when which who will with you
    aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht sich
    sie sind und von wie wir wird zu
    à au aux avec ce dans de du elle en est et il la le les mais ne nous par pas plus pour que qui se son sont sur
    un une
    al como con del el ha las lo los más o para pero por su sus una y
    """.split())

BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Tokens in a class, id or role attribute that indicate adverts, comments, other boilerplate or the main content.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies reply".split())
BOILERPLATE_NAMES = ADVERT_NAMES.union(
    COMMENT_NAMES,
    """
    alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog foot footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related share
    sharing side sidebar signup social sponsor sponsored subscribe topbar widget
    """.split(),
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# How strongly the markup indicates article content, and the text score multiplier for each zone.
UNMARKED, CONTENT, ARTICLE = range(3)
ZONE_ODDS = (1.0, 3.0, 10.0)

# How strongly the markup indicates boilerplate, and the text score multiplier for each level.
UNSUSPECTED, HINTED, NAMED, DECLARED = range(4)
BOILERPLATE_ODDS = (1.0, 0.3, 0.02, 0.02)
# Declared boilerplate can be selected as the article only if its weighted text length, in code points, exceeds this.
PROSE_OVERRIDE_THRESHOLD = 100

# Lengths are in code points; densities are fractions of a block's words (stop words) or code points (links).
SHORT_BLOCK, LONG_BLOCK = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.08, 0.16
MANY_LINKS, ONLY_LINKS = 0.4, 0.97

# In scripts written without spaces, each character counts as a word.
WORD_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u3040-\u9fff]|[^\s,.;:!?'’\u0e00-\u0eff\u3040-\u9fff]+"
)
# If the stop word list does not match a page, fall back to its most frequent words plus all very short words.
OWN_STOP_WORDS, SHORT_WORD = 10, 3

BLOCK_SCHEMA = (
    "struct<text: string, tag: string, link_chars: int, stop_density: double, "
    "region: int, zone: int, odds: double, declared: boolean, doubted: boolean, furniture: array<int>>"
)
PAGE_END = 2**31 - 1


def parse_warc_records(raw_df: DataFrame) -> DataFrame:
    """Parse each binary ``record`` (one uncompressed WARC record) into the columns ``resolve_revisits`` expects.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile`` and ``truncated``, plus the HTTP
    response's ``status``, ``headers`` (ordered name/value pairs with lowercased names) and ``payload``. Missing or
    malformed fields are null. A record shorter than its Content-Length is marked as truncated.
    """

    def extract_warc_field(name: str) -> Column:
        return F.nullif(
            F.regexp_extract("warc_head", rf"(?i)\n{name}:[ \t]*([^\r]*[^\s])", 1),
            F.lit(""),
        )

    def parse_header(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    record = F.col("record")
    block = F.col("block")
    content_length = F.col("declared")
    unfolded_head = F.regexp_replace("http_head", r"\r\n[ \t]+", " ")
    return (
        raw_df.select(
            record,
            F.substring_index(record.cast("string"), BLANK_LINE, 1).alias("warc_head"),
        )
        .withColumn("declared", extract_warc_field("Content-Length").try_cast("int"))
        .withColumn(
            "block",
            record.substr(
                F.octet_length("warc_head") + 5,
                F.coalesce(content_length, F.length(record)),
            ),
        )
        .withColumn("http_head", F.substring_index(block.cast("string"), BLANK_LINE, 1))
        .select(
            extract_warc_field("WARC-Record-ID").alias("record_id"),
            F.lower(extract_warc_field("WARC-Type")).alias("warc_type"),
            extract_warc_field("WARC-Target-URI").alias("target_uri"),
            F.try_to_timestamp(extract_warc_field("WARC-Date")).alias("warc_date"),
            extract_warc_field("WARC-Profile").alias("profile"),
            (
                extract_warc_field("WARC-Truncated").isNotNull()
                | (F.length(block) < content_length).eqNullSafe(True)
            ).alias("truncated"),
            F.regexp_extract("http_head", r"^HTTP/[\d.]+ +(\d{3})\b", 1)
            .try_cast("int")
            .alias("status"),
            F.transform(
                F.regexp_extract_all(unfolded_head, F.lit(r"\n([^:\s]+:[^\r]*)"), 1),
                parse_header,
            ).alias("headers"),
            block.substr(F.octet_length("http_head") + 5, F.length(block)).alias(
                "payload"
            ),
        )
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of ``url``, or null if it is not an absolute URL.

    Following RFC 3986, 6.2, lowercases the scheme and host, removes the default port and dot segments, decodes escaped
    unreserved characters and uppercases other percent escapes. Also drops user info, the fragment and tracking
    parameters, and sorts the remaining query parameters.
    """

    def normalize_escape(chunk: Column) -> Column:
        hex_code = chunk.substr(2, 2)
        escape = (
            F.when(
                chunk.rlike(r"(?i)^%(2[de]|3\d|[46][1-9a-f]|[57][\da]|5f|7e)"),
                F.unhex(hex_code).cast("string"),
            )
            .when(chunk.rlike(r"^%\p{XDigit}{2}"), F.upper(chunk.substr(1, 3)))
            .otherwise(chunk.substr(1, 3))
        )
        return F.concat(escape, F.substr(chunk, F.lit(4)))

    def extract_part(group_index: int) -> Column:
        text = F.regexp_extract(url, URL_PATTERN, group_index)
        normalized = F.array_join(
            F.transform(F.split(text, "(?=%)"), normalize_escape), ""
        )
        return F.when(url.contains("%"), normalized).otherwise(text)

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, "/[^/]*$", "")
        return (
            F.when(segment == ".", path)
            .when(segment == "..", parent)
            .otherwise(F.concat_ws("/", path, segment))
        )

    origin = F.lower(F.concat(extract_part(1), F.lit("://"), extract_part(2)))
    origin = F.regexp_replace(
        F.regexp_replace(origin, r"^(http:.*):80$|^(https:.*):443$", "$1$2"),
        r"[.:]$",
        "",
    )
    segments = F.split(
        F.regexp_replace(
            F.regexp_replace(extract_part(3), r"/(\.\.?)$", "/$1/"), "^/", ""
        ),
        "/",
    )
    parameters = F.filter(
        F.split(extract_part(4), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.concat_ws("&", F.sort_array(parameters))
    normalized_url = F.concat(
        origin, F.aggregate(segments, F.lit(""), resolve_segment), F.lit("?"), query
    )
    return F.when(url.rlike(URL_PATTERN), F.regexp_replace(normalized_url, r"\?$", ""))


def _asof_join_responses(captures_df: DataFrame) -> DataFrame:
    """As-of join each ``revisit`` to the latest earlier ``response`` with the same ``url``.

    A window partitioned only by URL would sort all of a URL's captures in one task. Instead, captures are range
    partitioned evenly, and each partition is seeded with the URL's latest response from the preceding partitions.
    The checkpoint pins each row's partition id so that a task retry cannot change it.
    """
    # Revisits have a null `response`, so they sort first on tied dates and only match strictly earlier responses.
    order_cols = ["warc_date", "response", "revisit.record_id"]
    partitioned_df = (
        captures_df.repartitionByRange("url", *order_cols)
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    prior_ranges_window = (
        Window.partitionBy("url")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        partitioned_df.groupBy("url", "range")
        .agg(F.max("response").alias("response"))
        .withColumn("response", F.max("response").over(prior_ranges_window))
        .where(F.col("response").isNotNull())
    )
    running_window = (
        Window.partitionBy("url", "range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.unionByName(carry_forward_df, allowMissingColumns=True)
        .repartitionById(
            int(captures_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "range",
        )
        .withColumn("response", F.max("response").over(running_window))
        .where(F.col("revisit").isNotNull())
        .drop("range")
    )


def _apply_bloom_filter(rows: DataFrame, key: Column, members: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in the single column of ``members``, plus false positives, without shuffling ``rows``.

    Each member sets three bits in one word of a Bloom filter, which is broadcast as a table of words. The false
    positive rate is about 1% for up to ten million members; far beyond that, the filter just becomes less selective.
    """

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        bits = (
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), F.hash(value, F.lit(n))
            )
            for n in range(3)
        )
        return F.pmod(F.xxhash64(value), F.lit(BLOOM_FILTER_WORDS)), reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )

    word_index, mask = get_word_and_mask(F.col(members.columns[0]))
    bloom_df = (
        members.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .checkpoint()
    )
    word_index, mask = get_word_and_mask(key)
    return rows.join(
        F.broadcast(bloom_df),
        (word_index == bloom_df.word) & (mask.bitwiseAND(bloom_df.bits) == mask),
        "left_semi",
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Rebuild the full response behind each server-not-modified revisit among the ``parse_records``.

    A revisit refers to the latest full response (status 200, not truncated) of its canonical URL that is strictly
    earlier; at equal dates the greater record id is the later. Their validators must agree (RFC 9111, 4.3.4): the
    ETag if both have one, weakly only if the revisit's is weak, or else Last-Modified. A revisit without validators
    contradicts nothing. ``outcome`` is one of

    * ``resolved``: ``status``, ``headers`` and ``payload`` are the response's, and the revisit's headers replace those
      of the same name, except ``KEPT_FIELDS`` and those that its Connection header names;
    * ``validator_mismatch``: the response, named in ``refers_to`` and ``refers_to_date``, is another version;
    * ``no_earlier_response``;
    * ``unreadable``: the revisit has no date or no absolute URL. Responses like that are ignored.

    There is one row per revisit. Records with the same id, URL and date count once. Other columns are ignored. A
    payload is passed on whole, however long, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(records_df.sparkSession)
    url = F.col("url")
    date = F.col("warc_date")
    response = F.col("response")
    num_salts = F.col("salts")
    is_full = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & ~F.col("truncated").eqNullSafe(True)
    )
    is_revisit = (F.col("warc_type") == "revisit") & F.coalesce(
        F.col("profile").contains("/revisit/server-not-modified"),
        F.col("status") == 304,
    )
    response_key = F.struct(
        date, "record_id", F.xxhash64("target_uri").alias("uri_hash")
    )

    # Exclude payloads from the as-of join. Those referenced by a revisit are shuffled once afterwards.
    captures_df = (
        records_df.select(
            canonical_url(F.col("target_uri")).alias("url"),
            date,
            "record_id",
            F.when(is_full, response_key).alias("response"),
            F.when(is_revisit, F.struct("record_id", "target_uri", "headers")).alias(
                "revisit"
            ),
        )
        .groupBy(url, date, "record_id")
        .agg(F.max("response").alias("response"), F.max("revisit").alias("revisit"))
        .where(
            F.col("revisit").isNotNull()
            | (response.isNotNull() & url.isNotNull() & date.isNotNull())
        )
        .select(
            url,
            date,
            F.when(F.col("revisit").isNull(), response).alias("response"),
            "revisit",
        )
    )
    revisits_df = _asof_join_responses(captures_df).checkpoint()

    num_partitions = int(
        records_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys_df = (
        revisits_df.groupBy(response)
        .agg(F.ceil(F.count(response) / REVISITS_PER_COPY).alias("salts"))
        .where(num_salts > 1)
        .orderBy(num_salts.desc(), response)
        .limit(HOT_RESPONSES)
        .select(
            F.xxhash64(response).alias("hot_key"),
            F.least(num_salts, F.lit(8 * num_partitions)).alias("salts"),
        )
        .dropDuplicates(["hot_key"])
        .checkpoint()
    )
    is_hot = F.xxhash64(response) == F.col("hot_key")
    matched_df = revisits_df.where(response.isNotNull())
    full_responses_df = records_df.where(is_full).select(
        response_key.alias("response"), "headers", "payload"
    )
    stored_df = (
        _apply_bloom_filter(full_responses_df, response, matched_df.select(response))
        .groupBy(response)
        .agg(F.max(F.struct("headers", "payload")).alias("stored"))
    )
    unsalted_df = matched_df.join(F.broadcast(hot_keys_df), is_hot, "left_anti").join(
        stored_df, "response", "left"
    )
    salted_df = (
        matched_df.join(F.broadcast(hot_keys_df), is_hot)
        .withColumn("salt", F.pmod(F.xxhash64("revisit.record_id", date), num_salts))
        .join(
            stored_df.join(F.broadcast(hot_keys_df), is_hot).select(
                response,
                "stored",
                F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
            ),
            ["response", "salt"],
            "left",
        )
    )
    joined_df = unsalted_df.unionByName(
        salted_df.select(*unsalted_df.columns)
    ).unionByName(revisits_df.where(response.isNull()), allowMissingColumns=True)

    def get_header(headers_col: str, name: str) -> Column:
        return F.get(
            F.filter(headers_col, lambda header: header.getField("name") == name), 0
        ).getField("value")

    def strip_weak_prefix(etag: Column) -> Column:
        return F.regexp_replace(etag, "^W/", "")

    new_etag = get_header("revisit.headers", "etag")
    old_etag = get_header("stored.headers", "etag")
    new_mtime = get_header("revisit.headers", "last-modified")
    old_mtime = get_header("stored.headers", "last-modified")
    validators_match = F.coalesce(
        F.when(
            new_etag.startswith("W/"),
            strip_weak_prefix(new_etag) == strip_weak_prefix(old_etag),
        ).otherwise(new_etag == old_etag),
        new_mtime == old_mtime,
        new_etag.isNull() & new_mtime.isNull(),
    )
    outcome = (
        F.when(url.isNull() | date.isNull(), "unreadable")
        .when(response.isNull(), "no_earlier_response")
        .when(validators_match, "resolved")
        .otherwise("validator_mismatch")
    )

    connection_values = F.filter(
        "revisit.headers", lambda header: header.getField("name") == "connection"
    ).getField("value")
    hop_by_hop_names = F.split(F.lower(F.concat_ws(",", connection_values)), r"\s*,\s*")
    updated_headers = F.filter(
        F.coalesce("revisit.headers", F.array()),
        lambda header: ~header.getField("name").isin(*PRESERVED_HEADERS)
        & ~F.array_contains(hop_by_hop_names, header.getField("name")),
    )
    unchanged_headers = F.filter(
        F.coalesce("stored.headers", F.array()),
        lambda header: ~F.array_contains(
            F.col("updates").getField("name"), header.getField("name")
        ),
    )
    is_resolved = F.col("outcome") == "resolved"
    return joined_df.withColumns(
        {"outcome": outcome, "updates": updated_headers}
    ).select(
        "revisit.record_id",
        "revisit.target_uri",
        url.alias("canonical_url"),
        date,
        "outcome",
        F.col("response.record_id").alias("refers_to"),
        F.col("response.warc_date").alias("refers_to_date"),
        F.when(is_resolved, 200).alias("status"),
        F.when(is_resolved, F.concat(unchanged_headers, "updates")).alias("headers"),
        F.when(is_resolved, F.col("stored.payload")).alias("payload"),
    )


def resolve_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the not-modified revisits in ``warc_records``, a table with one binary WARC ``record`` per row.

    If ``output_dir`` is set, the result is written to ``revisits`` in a new run folder under it.
    """
    revisits_df = resolve_revisits(
        parse_warc_records(spark.read.parquet(f"{data_dir}/warc_records.parquet"))
    )
    if output_dir:
        path = f"{new_run_folder(spark, output_dir)}/revisits"
        revisits_df.write.parquet(path)
        return spark.read.parquet(path)
    return revisits_df


class _Region(NamedTuple):
    """Classification features derived from the markup enclosing a block.

    ``furniture`` is the block index range of the innermost boilerplate element, or the whole page if there is none.
    ``doubted`` marks a block inside an ambiguously named element, which is classified on its own features alone.
    """

    number: int = 0
    zone: int = UNMARKED
    odds: float = 1.0
    declared: bool = False
    doubted: bool = False
    furniture: Sequence[int] = (0, PAGE_END)


class _Element(NamedTuple):
    """An open HTML element and the state its children inherit."""

    tag: str
    block_tag: str = ""
    region: _Region = _Region()
    linked: bool = False
    unseen: bool = False


def _boilerplate_level(tag: str, token_sets: Sequence[set[str]]) -> int:
    """Return an element's boilerplate level from its tag and the tokens of each class, id and role."""
    all_tokens = set().union(*token_sets)
    if (tag in BOILERPLATE_TAGS and tag != "form") or (
        all_tokens and all_tokens <= BOILERPLATE_NAMES
    ):
        return DECLARED
    if tag != "article" and (
        all_tokens & (ADVERT_NAMES | COMMENT_NAMES)
        or any(tokens <= BOILERPLATE_NAMES for tokens in token_sets)
    ):
        return NAMED
    return HINTED if tag == "form" or all_tokens & BOILERPLATE_NAMES else UNSUSPECTED


class _BlockSplitter(HTMLParser):
    """Split a page into blocks of visible text, recording each block's tag, link character count and region."""

    def __init__(self) -> None:
        super().__init__()
        self.open = [_Element("")]
        self.open_tags = Counter()
        self.regions = count(1)
        self.blocks = []
        self.pieces = []
        self.link_chars = 0
        self.after_break = False

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(
                (text, self.open[-1].block_tag, self.link_chars, self.open[-1].region)
            )
        self.pieces, self.link_chars = [], 0

    def region_of(
        self, tag: str, attributes: dict[str, str | None], parent: _Region
    ) -> _Region:
        """Return the region for a block element opened inside the ``parent`` region."""
        if tag == "main" or attributes.get("role") == "main":
            return _Region(next(self.regions), max(parent.zone, CONTENT))
        attr_values = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).split()
        token_sets = [
            {token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", value)}
            for value in attr_values
        ]
        in_article = parent.zone == ARTICLE
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        # A header inside an article contains its title, and a nested article is usually a comment.
        if in_article:
            tag, token_sets = tag.replace("header", "div"), [
                tokens - {"header"} for tokens in token_sets
            ]
        level = max(
            _boilerplate_level(tag, list(filter(None, token_sets))),
            NAMED * (in_article and tag == "article"),
        )
        zone = max(
            parent.zone,
            ARTICLE * is_article,
            CONTENT * any(tokens & CONTENT_NAMES for tokens in token_sets),
        )

        # On sections, headings and elements inside an article, names often describe the topic, e.g. "related-work".
        if (
            level == HINTED
            and tag != "form"
            and (in_article or re.fullmatch(r"section|h\d", tag))
        ):
            return parent._replace(doubted=True)
        if level:
            odds = parent.odds * BOILERPLATE_ODDS[level]
            is_declared = parent.declared or level == DECLARED
            return _Region(
                next(self.regions),
                zone,
                odds,
                is_declared,
                parent.doubted,
                [len(self.blocks), PAGE_END],
            )
        return (
            parent
            if zone == parent.zone
            else parent._replace(number=next(self.regions), zone=zone, doubted=False)
        )

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.pieces.append(data)
            self.after_break = self.after_break and data.isspace()
            if self.open[-1].linked:
                self.link_chars += len(" ".join(data.split()))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block or (tag == "br" and self.after_break):
            self.end_block()
        if tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        # Implicitly close a paragraph at the next block, and a list item or cell at the next tag of the same type.
        enclosing_tag = self.open[-1].block_tag
        if (is_block and enclosing_tag == "p") or (
            tag == enclosing_tag and tag in ("li", "dd", "dt", "td", "th")
        ):
            self.handle_endtag(enclosing_tag)
        if tag in VOID_TAGS:
            return

        # Ignore attributes on <html> and <body>: they carry no information about individual blocks.
        parent = self.open[-1]
        attributes = {} if tag in ("html", "body") else dict(attrs)
        is_hidden = (
            "hidden" in attributes
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
        # Inline elements need an exact advert class: ids like "x4ad9" and code with class "comment" are body text.
        is_inline_advert = not is_block and not ADVERT_NAMES.isdisjoint(
            (attributes.get("class") or "").split()
        )
        skip_text = (
            parent.unseen or tag in INVISIBLE_TAGS or is_hidden or is_inline_advert
        )
        affects_region = is_block and (
            attributes or tag in BOILERPLATE_TAGS or tag in ("article", "main")
        )
        region = (
            self.region_of(tag, attributes, parent.region)
            if affects_region
            else parent.region
        )
        in_link = "href" in attributes if tag == "a" else parent.linked
        block_tag = tag if is_block or tag in INVISIBLE_TAGS else parent.block_tag
        self.open.append(_Element(tag, block_tag, region, in_link, skip_text))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        open_count = self.open_tags[tag]
        while open_count and self.open_tags[tag] == open_count:
            if self.open[-1].tag in BLOCK_TAGS and self.pieces:
                self.end_block()
            closed = self.open.pop()
            self.open_tags[closed.tag] -= 1
            if closed.region.furniture is not self.open[-1].region.furniture:
                closed.region.furniture[1] = len(self.blocks)


def _stop_word_densities(
    texts: Sequence[str], stop_words: Collection[str]
) -> list[float]:
    """Return each block's stop word density, falling back to frequent and short words if few ``stop_words`` occur."""
    block_words = [WORD_PATTERN.findall(text.lower()) for text in texts]
    stop_counts = [sum(map(stop_words.__contains__, words)) for words in block_words]
    if sum(stop_counts) < FEW_STOP_WORDS * sum(map(len, block_words)):
        frequent_words = {
            word
            for word, n in Counter(chain.from_iterable(block_words)).most_common(
                OWN_STOP_WORDS
            )
            if n > 1
        }
        stop_counts = [
            sum(len(word) <= SHORT_WORD or word in frequent_words for word in words)
            for words in block_words
        ]
    return [
        stop_count / max(len(words), 1)
        for stop_count, words in zip(stop_counts, block_words)
    ]


def _split_blocks(html: Column, stop_words: Collection[str]) -> Column:
    return_type = ArrayType(DataType.fromDDL(BLOCK_SCHEMA))
    arrow_type, stop_words = to_arrow_type(return_type), frozenset(stop_words)

    @F.arrow_udf(return_type)
    def split(pages: pa.Array) -> pa.Array:
        blocks = []
        for page in pages:
            splitter = _BlockSplitter()
            # Browsers treat "<![" as the start of a comment, whereas Python's parser would raise an error.
            splitter.feed((page.as_py() or "").replace("<![", "<! ["))
            # If the page is truncated inside a tag or comment, close() would emit that fragment as text.
            if not splitter.rawdata.startswith("<"):
                splitter.close()
            splitter.end_block()
            densities = _stop_word_densities(
                [text for text, *_ in splitter.blocks], stop_words
            )
            blocks.append(
                [
                    (*block[:3], density, *block[3])
                    for block, density in zip(splitter.blocks, densities)
                ]
            )
        return pa.array(blocks, arrow_type)

    return split(F.make_valid_utf8(html))


def _classify_block(block: Column) -> Column:
    """Label a block from its own features as G(ood), B(ad), or undecided: N(ear good), H(eading) or S(hort)."""
    length = F.length(block.text)
    stop_density = block.stop_density
    in_content = (block.zone > UNMARKED) & ~block.doubted
    is_paragraph = block.tag.isin("p", "pre", "blockquote")
    is_heading = block.tag.isin("h1", "h2", "h3", "h4", "h5", "h6")
    is_sentence = F.right(block.text, F.lit(1)).isin(*".!?…。")
    # Article body text may have a high link density. A link-only block is kept if more article text follows.
    is_article_item = (block.zone == ARTICLE) & block.tag.isin(
        "li", "dd", "dt", "td", "th", "figcaption"
    )
    link_density = block.link_chars / length
    is_body_text = in_content & (is_paragraph | is_heading | is_article_item)
    return (
        F.when((link_density > MANY_LINKS) & ~is_body_text, "B")
        .when(link_density > ONLY_LINKS, "H")
        .when(~in_content & block.text.contains("©"), "B")
        .when(
            length < SHORT_BLOCK,
            F.when(in_content | is_paragraph, "N").when(is_heading, "H").otherwise("S"),
        )
        .when(
            (stop_density >= MANY_STOP_WORDS) & (in_content | (length > LONG_BLOCK)),
            "G",
        )
        # Code, tables and names have no stop words, so require them only when there is no other content signal.
        .when(
            (stop_density >= FEW_STOP_WORDS) | in_content | is_paragraph | is_sentence,
            "N",
        )
        .otherwise("B")
    )


def _main_block_index(blocks: Column) -> Column:
    """Return the index of the first prose block in the highest-scoring region, or null if no region qualifies."""

    def score_block(block: Column, index: Column) -> Column:
        weight = (
            F.when(block.label == "G", 1.0)
            .when(block.tag.startswith("h"), 0.01)
            .otherwise(0.5)
        )
        score = (
            F.length(block.text)
            * weight
            * block.odds
            * F.lit(list(ZONE_ODDS))[block.zone]
        )
        penalty = (block.declared.cast("double") * PROSE_OVERRIDE_THRESHOLD).alias(
            "handicap"
        )
        entry = F.struct(
            block.region.alias("region"),
            index.alias("place"),
            score.alias("prose"),
            penalty,
        )
        return F.when(block.label.isin("G", "N"), entry)

    def make_candidate(score: Column, index: Column) -> Column:
        return F.struct(score.alias("weight"), index.alias("place"))

    def accumulate(acc: Column, entry: Column) -> Column:
        same_region = acc.region == entry.region
        score = (
            F.when(same_region, acc.own.weight).otherwise(-entry.handicap) + entry.prose
        )
        current = make_candidate(
            score, F.when(same_region, acc.own.place).otherwise(entry.place)
        )
        return F.struct(
            entry.region.alias("region"),
            current.alias("own"),
            F.greatest(current, acc.best).alias("best"),
        )

    empty_candidate = make_candidate(F.lit(0.0), F.lit(None).cast("int"))
    initial_state = F.struct(
        F.lit(-1).alias("region"),
        empty_candidate.alias("own"),
        empty_candidate.alias("best"),
    )
    return F.aggregate(
        F.sort_array(F.array_compact(F.transform(blocks, score_block))),
        initial_state,
        accumulate,
    ).best.place


def _resolve_labels_by_context(labels: Column) -> Column:
    """Resolve each undecided run in a page's string of first-pass labels using its good or bad neighbours.

    Page boundaries count as bad. A run between neighbours with the same label inherits it. Otherwise it is good from
    its good neighbour up to its farthest near-good block (or heading, if the good block follows), and bad beyond that.
    """

    def resolve_run(run: Column, neighbours: Column) -> Column:
        length = F.length(run)
        prefix_length = F.length(F.rtrim(run, F.lit("SH")))
        suffix_length = F.length(F.ltrim(run, F.lit("S")))
        inherited = (
            F.when(
                neighbours == "GB",
                F.rpad(F.repeat(F.lit("G"), prefix_length), length, F.lit("B")),
            )
            .when(
                neighbours == "BG",
                F.lpad(F.repeat(F.lit("G"), suffix_length), length, F.lit("B")),
            )
            .otherwise(F.repeat(neighbours.substr(1, 1), length))
        )
        return F.concat(inherited, neighbours.substr(2, 1))

    decided_labels = F.concat(
        F.lit("B"), F.regexp_replace(labels, "[^GB]", ""), F.lit("B")
    )
    neighbour_pairs = F.regexp_extract_all(decided_labels, F.lit("(?=(..))"), 1)
    return F.array_join(
        F.zip_with(F.split(labels, "[GB]"), neighbour_pairs, resolve_run), ""
    ).substr(F.lit(1), F.length(labels))


def extract_main_text(
    pages_df: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Replace ``html`` with ``text``: the page's main content blocks in order, one per line. All rows are preserved.

    The Python UDF only splits the page into blocks and computes their features, decoding character references and
    collapsing whitespace. The first pass labels each block by length, stop word density and link density; the second
    resolves undecided blocks from their nearest decided neighbours (Pomikalek, 2011). If a page has no good block,
    near-good blocks are promoted to good so that short articles are not lost.

    Comments and notices also look like prose, so markup is used between the passes as a weighted signal, never as a
    hard filter on candidates. The region with the highest weighted text length is selected as the article, regardless
    of how its enclosing elements are named. Boilerplate that does not enclose it, and blocks outside its zone, are bad.

    Null or empty HTML, or a page without an article, yields an empty string, and empty input returns no rows. Unclosed
    and unmatched tags are tolerated. An existing ``text`` column is overwritten.
    """
    passthrough_cols = [f"`{name}`" for name in pages_df.drop("html", "text").columns]
    blocks, labels = F.col("blocks"), F.col("labels")

    def relabel_block(block: Column, main_block: Column) -> Column:
        is_boilerplate = ~(
            (block.furniture[0] <= main_block.place)
            & (main_block.place < block.furniture[1])
        )
        label = F.when(
            ~is_boilerplate & (block.zone >= main_block.zone), block.label
        ).otherwise("B")
        # Drop in-article boilerplate, such as an advert, so that the surrounding paragraphs stay adjacent.
        return F.when(
            ~is_boilerplate | (block.zone < ARTICLE),
            F.struct(block.text.alias("text"), label.alias("label")),
        )

    main_block = F.transform(
        F.array(_main_block_index(blocks)),
        lambda index: F.struct(index.alias("place"), blocks[index].zone.alias("zone")),
    )[0]
    final_labels = F.split(_resolve_labels_by_context(labels), "")
    good_texts = F.zip_with(
        blocks, final_labels, lambda block, label: F.when(label == "G", block.text)
    )
    return (
        pages_df.select(
            F.struct(*passthrough_cols).alias("row"),
            _split_blocks(F.col("html"), stop_words).alias("blocks"),
        )
        .withColumn(
            "blocks",
            F.transform(
                blocks, lambda block: block.withField("label", _classify_block(block))
            ),
        )
        .withColumn(
            "blocks",
            F.array_compact(
                F.zip_with(
                    blocks, F.array_repeat(main_block, F.size(blocks)), relabel_block
                )
            ),
        )
        .withColumn("labels", F.array_join("blocks.label", ""))
        .withColumn(
            "labels",
            F.when(labels.contains("G"), labels).otherwise(
                F.translate(labels, "N", "G")
            ),
        )
        .select("row.*", F.array_join(good_texts, "\n").alias("text"))
    )


def extract_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the main text of every page, removing menus, footers, adverts, comments and markup.

    If ``output_dir`` is set, the result is written to ``articles`` in a new run folder under it.
    """
    limit_arrow_batch_size(spark)
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )
    articles_df = extract_main_text(pages_df).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    if output_dir:
        path = f"{new_run_folder(spark, output_dir)}/articles"
        articles_df.write.parquet(path)
        return spark.read.parquet(path)
    return articles_df
