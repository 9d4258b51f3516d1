"""Error log reports and correlation of errors with failed loads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.names import column
from loadbay.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    timestamp_ntz_literal,
    to_period_index,
)
from loadbay.operators.joins import lookup
from loadbay.operators.run_reports import succeeded
from loadbay.sources.tables import RUN_KEY

# A failed load's description starts with this prefix, followed by ``OWNER.OBJECT`` and a space.
LOAD_ERROR_PREFIX = "Load of "
# An error matches a run if it is logged at most ERROR_LEAD before or ERROR_LAG after the run ends.
ERROR_LEAD = timedelta(seconds=1)
ERROR_LAG = timedelta(seconds=5)

_MICROSECOND = timedelta(microseconds=1)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches a whole line of the form ``at UNIT line N``.
_STACK_FRAME_PATTERN = r"(?<![^\n])at ([^ \n]+ line [0-9]{1,9})(?![^\n])"


def get_recent_rows(
    df: DataFrame,
    time_column: str,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return the log rows with a timestamp at or after ``as_of - lookback``, newest first."""
    timestamp = column(time_column)
    return df.filter(timestamp >= timestamp_ntz_literal(as_of - lookback)).orderBy(
        timestamp.desc()
    )


def group_errors_by_signature(errors_df: DataFrame) -> DataFrame:
    """Group errors by code and message, masking names and numbers and normalizing case and whitespace."""
    signature = F.translate(
        F.coalesce("message", F.lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    for pattern, placeholder in (
        (r"(?s)>>.*?<<", "?"),
        ("[0-9]+", "#"),
        (r"[ \t\r\n]+", " "),
    ):
        signature = F.regexp_replace(signature, pattern, placeholder)
    return errors_df.groupBy("code", F.trim(signature).alias("signature")).agg(
        F.count("*").alias("num_errors"),
        F.count_distinct("created_by").alias("num_users"),
        F.min("created_on").alias("first_seen"),
        F.max("created_on").alias("last_seen"),
    )


def summarize_error_origins(errors_df: DataFrame) -> DataFrame:
    """For each stack frame, count the errors raised there, the traces containing it and its occurrences."""
    raw_frames = F.regexp_extract_all("error_trace", F.lit(_STACK_FRAME_PATTERN), 1)
    frames = F.transform(
        raw_frames, lambda frame: F.regexp_replace(frame, " line 0*(?=[0-9])", " ")
    )
    traces_df = errors_df.withColumn("frames", frames).withColumn(
        "once", F.array_distinct("frames")
    )
    # Prepend each trace's distinct frames to its full frame list to compute all three counts in one pass.
    exploded_frames = F.posexplode(F.concat("once", "frames")).alias("place", "frame")
    frames_df = traces_df.withColumn("num_once", F.size("once")).select(
        "created_on", "num_once", exploded_frames
    )
    totals_df = frames_df.groupBy("frame").agg(
        F.count_if(F.col("place") == 0).alias("num_origins"),
        F.count_if(F.col("place") < F.col("num_once")).alias("num_errors"),
        F.count_if(F.col("place") >= F.col("num_once")).alias("num_frames"),
        F.max("created_on").alias("last_seen"),
    )
    return totals_df.select(
        F.substring_index("frame", " ", 1).alias("unit_name"),
        F.substring_index("frame", " ", -1).cast("int").alias("line_no"),
        *totals_df.drop("frame").columns,
    )


def sessionize_errors(errors_df: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Group errors into incidents per user and session, splitting on gaps longer than ``gap_seconds``.

    Errors in the same time bucket of that width always belong to one incident, so they are pre-aggregated.
    The window then processes one row per bucket, regardless of how many errors a session raised.
    """
    session_keys = ["created_by", "session_id"]
    bucket = to_period_index(
        epoch_micros(F.col("created_on")), gap_seconds * MICROS_PER_SECOND
    )
    code_counts_df = errors_df.groupBy(
        F.struct(session_keys).alias("session"), bucket.alias("period"), "code"
    ).agg(
        F.min("created_on").alias("first"),
        F.max("created_on").alias("last"),
        F.count("*").alias("num_errors"),
    )
    buckets_df = code_counts_df.groupBy("session", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    window_spec = Window.partitionBy("session").orderBy("period")
    exceeds_gap = F.col("first") - F.lag("last").over(window_spec) > F.lit(
        timedelta(seconds=gap_seconds)
    )
    incident_ids_df = buckets_df.withColumn("pause", exceeds_gap).select(
        "session", "period", F.count_if("pause").over(window_spec).alias("incident")
    )
    incidents = lookup(
        code_counts_df, incident_ids_df, ["session", "period"], "inner"
    ).groupBy("session", "incident")
    incidents = incidents.agg(
        F.min("first").alias("started_on"),
        F.max("last").alias("ended_on"),
        F.sum("num_errors").alias("num_errors"),
        F.count_distinct("code").alias("num_codes"),
        F.min(F.struct("first", "code"))["code"].alias("first_code"),
    )
    return incidents.select("session.*", *incidents.drop("session", "incident").columns)


def filter_load_errors(errors_df: DataFrame) -> DataFrame:
    """Return the errors whose description refers to a load."""
    return errors_df.filter(F.col("description").startswith(LOAD_ERROR_PREFIX))


def join_runs_to_errors(
    runs_df: DataFrame, errors_df: DataFrame, how: str
) -> DataFrame:
    """Join runs to the errors logged for their target around their end time, counted per timestamp.

    The prefix match and the time range are both rewritten as equi-join keys. Each description is exploded
    into its word prefixes, up to the word count of the longest target name (normally one word), and
    into the one or two time buckets in which a matching run could have ended.
    """
    target_name = F.concat("load_owner", F.lit("."), "load_object")
    max_words = runs_df.agg(F.max(F.regexp_count(target_name, F.lit(" ")) + 1)).scalar()
    subject = F.substr("description", F.lit(len(LOAD_ERROR_PREFIX) + 1))
    load_errors_df = filter_load_errors(errors_df).select(
        "created_on", "code", subject.alias("subject")
    )
    load_errors_df = load_errors_df.withColumn(
        "words", F.least(F.regexp_count("subject", F.lit(" ")), max_words)
    )
    prefix_lengths = F.explode(
        F.when(F.col("words") > 0, F.sequence(F.lit(1), "words"))
    )
    candidate_name = F.call_function(
        "substring_index", F.col("subject"), F.lit(" "), F.col("length")
    )
    error_counts_df = (
        load_errors_df.withColumn("length", prefix_lengths)
        .groupBy(candidate_name.alias("mention"), "created_on")
        .agg(F.count("*").alias("num_errors"), F.min("code").alias("code"))
    )

    bucket_micros = (ERROR_LEAD + ERROR_LAG) // _MICROSECOND
    earliest = F.col("created_on") - F.lit(ERROR_LAG)
    latest = F.col("created_on") + F.lit(ERROR_LEAD)
    buckets = F.sequence(
        *(
            to_period_index(epoch_micros(bound), bucket_micros)
            for bound in (earliest, latest)
        )
    )
    join_condition = (
        (target_name == F.col("mention"))
        & (
            to_period_index(epoch_micros(F.col("load_inst")), bucket_micros)
            == F.col("period")
        )
        & F.col("load_inst").between(earliest, latest)
    )
    return runs_df.join(
        error_counts_df.withColumn("period", F.explode(buckets)), join_condition, how
    )


def get_failed_run_errors(run_log_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Return each failed run with its error count and the timestamp and code of its first error."""
    joined_df = join_runs_to_errors(
        run_log_df.filter(~succeeded()).select(RUN_KEY), errors_df, "left"
    )
    return joined_df.groupBy(RUN_KEY).agg(
        F.coalesce(F.sum("num_errors"), F.lit(0)).alias("num_errors"),
        F.min("created_on").alias("first_error_on"),
        F.min_by("code", "created_on").alias("first_code"),
    )
