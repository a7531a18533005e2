"""Site-table operators: selections, searches, lyric parsing, lookups and dashboard counts.

The site answers these one request at a time; here each is a table-wide job, so a batch of
keys, probes or playback positions is resolved by one join instead of a loop of lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A lyric time mark: '[' mm ':' ss, any one character, two or three digits, ']'.
LYRIC_MARK = r"(?s)\[(\d{2}):(\d{2}).(\d{2,3})\]"
# Any bracketed text; a lyric without it is plain text.
BRACKETED = r"\[[^\]]*\]"
# Keywords of the playlist-style histogram on the dashboard.
STYLE_KEYWORDS = ["华语", "粤语", "欧美", "日韩", "BGM", "轻音乐", "乐器"]
# Display words of the user sex codes 0-3.
SEX_LABELS = ["female", "male", "group", "unknown"]
# A plausible e-mail: one '@', text before it, a dotted domain after it.
EMAIL_PATTERN = r"^[^@]+@[^@]*\.[^@]*$"
# Leading or trailing white space.
EDGE_SPACE = r"^\s+|\s+$"


def select_by_key(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (a semi-join; null keys never match)."""
    return df.join(keys, on, "left_semi").select(*df.columns)


def search_ci(df: DataFrame, columns: list[str], term: str) -> DataFrame:
    """Rows where any of ``columns`` contains ``term`` ignoring case; nulls never match."""
    needle = F.lower(F.lit(term))
    cond = None
    for c in columns:
        hit = F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        cond = hit if cond is None else cond | hit
    return df.filter(cond)


def filter_contains(df: DataFrame, column: str, word: str) -> DataFrame:
    """Case-sensitive literal substring filter; an empty word keeps every row."""
    if word == "":
        return df
    return df.filter(F.coalesce(F.col(column).contains(F.lit(word)), F.lit(False)))


def catalog_names(song: DataFrame) -> DataFrame:
    """Split ``artist-title`` names at '-': first field artist, second title, the rest dropped."""
    parts = F.split(F.col("name"), "-", -1)
    return song.select("id", F.get(parts, 0).alias("artist"), F.get(parts, 1).alias("title"))


def _utc(ts: str) -> Column:
    """Wall-clock time in UTC whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(ts))


def report_columns(consumer: DataFrame) -> DataFrame:
    """User rows rendered for reports: sex as a word, birth and creation time as text (UTC)."""
    label = F.lit(None).cast("string")
    for code in range(len(SEX_LABELS) - 1, -1, -1):
        label = F.when(F.col("sex") == code, F.lit(SEX_LABELS[code])).otherwise(label)
    return consumer.select(
        "id",
        label.alias("sex_label"),
        F.coalesce(F.date_format(_utc("birth"), "yyyy-MM-dd"), F.lit("")).alias("birth_text"),
        F.date_format(_utc("create_time"), "yyyy-MM-dd HH:mm:ss").alias("created_text"),
    )


def _mark_seconds(mark: Column) -> Column:
    """Seconds of a time mark: 60*mm plus the number between the first ':' and the next ':' or ']'."""
    minutes = F.regexp_extract(mark, r"^\[(\d{2}):", 1).cast("double")
    rest = F.regexp_extract(mark, r"^\[\d{2}:([^:\]]*)", 1)
    seconds = F.regexp_extract(rest, r"^\d+(\.\d*)?", 0).cast("double")
    return minutes * 60 + seconds


def lyric_lines(song: DataFrame) -> DataFrame:
    """One row per time mark: ``(song_id, idx, sec, text)``, numbered by time then file order.

    A line with several marks gives one row per mark; the text is the line without marks, and
    empty texts drop. Lines without a mark are skipped; a lyric with no bracketed text at all is
    one row at 0 s holding the whole text.
    """
    src = song.select(F.col("id").alias("song_id"), "lyric").filter(F.col("lyric").isNotNull())
    plain = src.filter(~F.col("lyric").rlike(BRACKETED)).select(
        "song_id", F.lit(0).alias("line_no"), F.lit(0).alias("mark_no"), F.lit(0.0).alias("sec"),
        F.col("lyric").alias("text"))
    lines = src.filter(F.col("lyric").rlike(BRACKETED)).select(
        "song_id", F.posexplode(F.split("lyric", "\n", -1)).alias("line_no", "line"))
    marks = (
        lines.filter(F.col("line").rlike(LYRIC_MARK))
        .select("song_id", "line_no", F.regexp_replace("line", LYRIC_MARK, "").alias("text"),
                F.posexplode(F.regexp_extract_all("line", F.lit(LYRIC_MARK), 0)).alias("mark_no", "mark"))
        .filter(F.col("text") != "")
        .select("song_id", "line_no", "mark_no", _mark_seconds(F.col("mark")).alias("sec"), "text")
    )
    rows = plain.unionByName(marks)
    w = Window.partitionBy("song_id").orderBy("sec", "line_no", "mark_no")
    return rows.select("song_id", (F.row_number().over(w) - 1).cast("int").alias("idx"), "sec", "text")


def plain_lyrics(song: DataFrame) -> DataFrame:
    """Marked lines in file order with marks removed (empty lines kept); plain text passes whole."""
    lines = F.split(F.col("lyric"), "\n", -1)
    marked = F.transform(F.filter(lines, lambda l: l.rlike(LYRIC_MARK)), lambda l: F.regexp_replace(l, LYRIC_MARK, ""))
    out = F.when(F.col("lyric").isNull(), F.lit(None)).when(
        ~F.col("lyric").rlike(BRACKETED), F.array(F.col("lyric"))).otherwise(marked)
    return song.select("id", out.alias("lines"))


def lyric_at(positions: DataFrame, lines: DataFrame) -> DataFrame:
    """Backward as-of join: for each ``(song_id, position)`` the last line starting at or before it.

    Each line is turned into the interval [sec, next line's sec) with ``lead``; among lines
    sharing a start the later one owns the interval. The lookup is then an equi-join on the song
    with a range predicate, which adaptive execution can split when one song is hot.
    """
    w = Window.partitionBy("song_id").orderBy("idx")
    spans = lines.select("song_id", "sec", "text", F.lead("sec").over(w).alias("until"))
    spans = spans.filter(F.col("until").isNull() | (F.col("until") > F.col("sec")))
    p = positions.alias("p")
    s = spans.alias("s")
    cond = (
        (F.col("p.song_id") == F.col("s.song_id"))
        & (F.col("s.sec") <= F.col("p.position"))
        & (F.col("s.until").isNull() | (F.col("p.position") < F.col("s.until")))
    )
    return p.join(s, cond, "left").select(F.col("p.song_id").alias("song_id"), "p.position", "s.text")


def playlist_songs(list_song: DataFrame, song: DataFrame) -> DataFrame:
    """Entries of every playlist with the song name; repeats kept, unknown songs dropped."""
    return list_song.join(song.select(F.col("id").alias("song_id"), "name"), "song_id", "inner").select(
        "id", "song_list_id", "song_id", "name")


def mark_existing(probes: DataFrame, probe_col: str, table: DataFrame, key_col: str) -> DataFrame:
    """One row per distinct probe with ``found`` = the exact value occurs in ``table.key_col``."""
    keys = table.select(F.col(key_col).alias(probe_col), F.lit(True).alias("found")).distinct()
    return probes.select(probe_col).distinct().join(keys, probe_col, "left").select(
        probe_col, F.coalesce("found", F.lit(False)).alias("found"))


def playlist_scores(song_list: DataFrame, rank_list: DataFrame) -> DataFrame:
    """Per playlist the integer-division mean of its ratings, 0 when unrated."""
    agg = rank_list.groupBy("song_list_id").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("n"))
    joined = song_list.select("id").join(agg.withColumnRenamed("song_list_id", "id"), "id", "left")
    return joined.select("id", F.coalesce(F.expr("total div n"), F.lit(0).cast("long")).alias("score"))


def rating_lookup(rank_list: DataFrame, consumer: DataFrame, song_list: DataFrame) -> DataFrame:
    """The user's own playlist score (earliest rating if repeated) and the playlist's mean score."""
    agg = rank_list.groupBy("song_list_id").agg(F.expr("sum(score) div count(1)").alias("avg"))
    own = rank_list.groupBy("consumer_id", "song_list_id").agg(F.min_by("score", "id").alias("own"))
    pairs = (
        own.join(consumer.select(F.col("id").alias("consumer_id")), "consumer_id", "left_semi")
        .join(song_list.select(F.col("id").alias("song_list_id")), "song_list_id", "left_semi")
    )
    return pairs.join(agg, "song_list_id", "left").select("consumer_id", "song_list_id", "own", "avg")


def _gram_at(column: str, k: int):
    return lambda i: F.substring(F.col(column), i, k)


def resolve_songs(requests: DataFrame, song: DataFrame, gram: int = 3) -> DataFrame:
    """Smallest song id whose name contains each request text, ignoring case; null when none.

    A substring match is found through a gram index instead of comparing every request with
    every song: each request is probed only against names sharing its rarest gram (all names
    containing the request share all of its grams), and every candidate is then checked
    against the whole texts. Requests shorter than a gram probe with their whole text.
    """
    names = song.select("id", F.lower("name").alias("lname")).filter(F.col("lname").isNotNull())
    # Every gram of length 1..gram of every name; short grams serve short requests.
    name_grams = names.select(
        "id", "lname",
        F.explode(F.array_distinct(F.flatten(F.array(*[
            F.transform(F.sequence(F.lit(1), F.greatest(F.length("lname") - k + 1, F.lit(1))), _gram_at("lname", k))
            for k in range(1, gram + 1)
        ])))).alias("g"),
    ).filter(F.length("g") > 0)
    df_ = name_grams.groupBy("g").agg(F.count(F.lit(1)).alias("df"))
    reqs = requests.select("request").distinct().withColumn("lreq", F.lower("request"))
    req_grams = reqs.select(
        "request", "lreq",
        F.explode(F.when(
            F.length("lreq") < gram, F.array("lreq")
        ).otherwise(F.transform(F.sequence(F.lit(1), F.length("lreq") - gram + 1),
                                lambda i: F.substring(F.col("lreq"), i, gram)))).alias("g"),
    ).filter(F.length("g") > 0)
    rarest = (
        req_grams.join(df_, "g", "left")
        .groupBy("request", "lreq")
        .agg(F.min_by("g", F.struct(F.coalesce("df", F.lit(0)), "g")).alias("g"),
             F.min(F.coalesce("df", F.lit(0))).alias("df"))
        .filter(F.col("df") > 0)
    )
    hits = (
        rarest.join(name_grams, "g")
        .filter(F.col("lname").contains(F.col("lreq")))
        .groupBy("request").agg(F.min("id").alias("song_id"))
    )
    # An empty request is part of every name.
    smallest = names.agg(F.min("id").alias("_smallest"))
    return (reqs.select("request").join(hits, "request", "left").crossJoin(F.broadcast(smallest))
            .select("request", F.when(F.col("request") == "", F.col("_smallest")).otherwise(F.col("song_id")).alias("song_id")))


def count_rows(tables: dict[str, DataFrame], label: str = "entity") -> DataFrame:
    """One row per named table with its row count."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias(label), "n")
        out = part if out is None else out.unionByName(part)
    return out


def sex_distribution(df: DataFrame) -> DataFrame:
    """Rows with sex code 0 (female) and 1 (male); other codes and nulls are not counted."""
    agg = df.agg(F.count_if(F.col("sex") == 0).alias("female"), F.count_if(F.col("sex") == 1).alias("male"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("female").alias("sex"), F.col("female").alias("n")),
        F.struct(F.lit("male").alias("sex"), F.col("male").alias("n")),
    )).alias("r")).select("r.*")


def keyword_histogram(df: DataFrame, column: str, keywords: list[str], label: str = "keyword") -> DataFrame:
    """Rows whose ``column`` contains each keyword (case-sensitive); a row may count in several."""
    aggs = [F.count_if(F.coalesce(F.col(column).contains(F.lit(k)), F.lit(False))).alias(f"k{i}")
            for i, k in enumerate(keywords)]
    return df.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(k).alias(label), F.col(f"k{i}").alias("n")) for i, k in enumerate(keywords)
    ])).alias("r")).select("r.*")


def clean_profiles(consumer: DataFrame) -> DataFrame:
    """Trim name, phone and e-mail, null empty phone and e-mail, and list invalid fields in ``errors``."""
    def strip(c: str) -> Column:
        return F.regexp_replace(F.col(c), EDGE_SPACE, "")

    phone = F.nullif(strip("phone_num"), F.lit(""))
    email = F.nullif(strip("email"), F.lit(""))
    username = strip("username")
    checks = F.array(
        F.when(F.length(username) < 3, F.lit("username")),
        F.when(F.col("sex").isNull(), F.lit("sex")),
        F.when(F.col("birth").isNull(), F.lit("birth")),
        F.when(email.isNotNull() & ~email.rlike(EMAIL_PATTERN), F.lit("email")),
    )
    return consumer.select(
        "id", username.alias("username"), phone.alias("phone_num"), email.alias("email"),
        F.array_compact(checks).alias("errors"),
    )


def route_targets(events: DataFrame, type_col: str = "type") -> DataFrame:
    """Favourites and comments point at a song (type 0) or a playlist (type 1): keep the id of
    the target kind and null the other one."""
    song = F.when(F.col(type_col) == 0, F.col("song_id"))
    playlist = F.when(F.col(type_col) == 1, F.col("song_list_id"))
    return events.withColumn("song_id", song).withColumn("song_list_id", playlist)


def favourite_songs(collect: DataFrame, song: DataFrame) -> DataFrame:
    """Saved songs with their details, one row per save; playlists and unknown songs drop."""
    details = song.select(F.col("id").alias("song_id"), "name", "introduction", "pic", "lyric", "url")
    return collect.select("id", "user_id", "song_id").join(details, "song_id").select(
        "id", "user_id", "song_id", "name", "introduction", "pic", "lyric", "url")


def comments_with_authors(comment: DataFrame, consumer: DataFrame) -> DataFrame:
    """Every comment with its author's name and picture, both null for an unknown author."""
    authors = consumer.select(F.col("id").alias("user_id"), "username", "avator")
    return comment.join(authors, "user_id", "left").select(
        "id", "user_id", "username", "avator", "type", "song_id", "song_list_id", "content", "create_time", "up")


def submitted_comments(new: DataFrame) -> DataFrame:
    """Comments as the site stores them: content without blanks and control characters at its ends, and
    only the target that fits the type."""
    trimmed = F.regexp_replace("content", r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    return route_targets(new.withColumn("content", trimmed))


def dangling_rows(tables: dict[str, DataFrame], references: dict[str, str]) -> DataFrame:
    """``(reference, value)`` for every row whose reference, such as ``ratings.uid``, is no id of its target."""
    found = None
    for source, target in references.items():
        (table, column), (other, key) = source.split("."), target.split(".")
        ids = tables[other].select(F.col(key).alias("value"))
        part = tables[table].select(F.col(column).alias("value")).where("value is not null").join(ids, "value", "left_anti")
        part = part.select(F.lit(source).alias("reference"), "value")
        found = part if found is None else found.unionByName(part)
    return found


def dangling_counts(tables: dict[str, DataFrame], references: dict[str, str], dangling: DataFrame) -> DataFrame:
    """``(reference, total, dangling, missing_ids)`` for every reference, also where nothing dangles."""
    totals = None
    for source in references:
        table, column = source.split(".")
        part = tables[table].agg(F.count(column).alias("total")).select(F.lit(source).alias("reference"), "total")
        totals = part if totals is None else totals.unionByName(part)
    # Values first, so that one very common missing id is counted before rows meet.
    counts = dangling.groupBy("reference", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("reference").agg(
        F.sum("n").alias("dangling"), F.count(F.lit(1)).alias("missing_ids"))
    zero = F.lit(0).cast("long")
    return totals.join(counts, "reference", "left").select(
        "reference", "total", F.coalesce("dangling", zero).alias("dangling"), F.coalesce("missing_ids", zero).alias("missing_ids"))


def song_rating_lookup(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """For ``(uid, mid)`` pairs: the song's mean score (0 when unrated) and the user's own score,
    the earliest of repeated ratings, null when the user never rated the song."""
    avgs = ratings.groupBy("mid").agg(F.avg("score").alias("avg"))
    own = ratings.groupBy("uid", "mid").agg(F.min_by("score", F.struct("ts", "score")).alias("own"))
    return (pairs.select("uid", "mid").join(avgs, "mid", "left").join(own, ["uid", "mid"], "left")
            .select("uid", "mid", F.coalesce("avg", F.lit(0.0)).alias("avg"), "own"))


def apply_likes(comment: DataFrame, likes: DataFrame) -> DataFrame:
    """Add one to a comment's ``up`` count per like; comments without likes are unchanged."""
    counts = likes.groupBy(F.col("comment_id").alias("id")).agg(F.count(F.lit(1)).alias("_likes"))
    return comment.join(counts, "id", "left").withColumn(
        "up", F.coalesce("up", F.lit(0)) + F.coalesce("_likes", F.lit(0))).select(*comment.columns)


def catalog_with_user_tags(music: DataFrame, tags: DataFrame) -> DataFrame:
    """Catalog rows with the distinct user tags of each song, sorted and pipe-joined (null if none)."""
    per_song = tags.groupBy("mid").agg(F.array_join(F.array_sort(F.collect_set("tag")), "|").alias("user_tags"))
    return music.join(per_song, "mid", "left")
