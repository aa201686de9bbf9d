"""Streaming jobs for record updates. Each takes the update stream and an output folder, and returns a `StreamJob`.

Messages are deduplicated by `update_id` without a watermark, so the ids stay in the state store
indefinitely. `build_session` therefore selects Spark's RocksDB state store, which keeps them on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    make_dt_interval,
    struct,
    to_date,
    when,
)

from panelmend.functions.numbers import round_to_long
from panelmend.functions.text import keep_digits
from panelmend.operators.joins import fits_broadcast, join_dimension
from panelmend.operators.statistics import mode_from_counts
from panelmend.operators.tables import latest_per_key, union_by_name
from panelmend.plans.cleaning.cells import (
    parse_raw_number,
    parse_cell,
    parse_cell_in_range,
)
from panelmend.plans.schema import CUSTOMER, PANEL_NAMES, RAW_COLUMNS, SCORE
from panelmend.plans.updates.merges import UPDATE_ORDER
from panelmend.sources.keyed_table import KeyedTable
from panelmend.sources.storage import join_path, materialised
from panelmend.streaming.runner import StreamJob, for_each_batch

# An update that takes longer than this to arrive counts as late.
LATE_AFTER_HOURS = 24

SSN_DIGITS = 9
ALERT_SCHEMA = "update_id long, customer_id string, alert string"


def clean_updates(updates: DataFrame, folder: str) -> StreamJob:
    """Deduplicate, parse and range-check updates, and append them to a typed table. Nulls are not imputed."""
    parsed_columns = {
        "customer_id": parse_cell("customer_id"),
        "month_name": parse_cell("month_name"),
        "age": parse_cell_in_range("age"),
        "num_of_delayed_payment": round_to_long(
            parse_cell_in_range("num_of_delayed_payment")
        ),
        "num_credit_card": round_to_long(parse_cell_in_range("num_credit_card")),
        "annual_income": parse_cell("annual_income"),
        "payment_of_min_amount": parse_cell("payment_of_min_amount"),
    }
    cleaned = _deduplicate_updates(
        updates,
        *[
            column.alias(PANEL_NAMES[raw_name])
            for raw_name, column in parsed_columns.items()
        ],
    )
    path = join_path(folder, "clean_updates")
    writer = cleaned.writeStream.format("parquet").option("path", path)
    return StreamJob(
        writer,
        folder,
        lambda: updates.sparkSession.read.schema(cleaned.schema).parquet(path),
    )


def latest_records(updates: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest version of each record into a table keyed by id. An older version never replaces a newer one."""
    table = KeyedTable(
        updates.sparkSession, join_path(folder, "latest_records"), ["id"], UPDATE_ORDER
    )

    def upsert(batch: DataFrame, _: int) -> None:
        table.upsert(latest_per_key(batch, "id", UPDATE_ORDER, nulls_last=False))

    versions = updates.where(col("id").isNotNull()).select(
        "id", *UPDATE_ORDER, *RAW_COLUMNS[1:]
    )
    return StreamJob(
        versions.writeStream.foreachBatch(upsert),
        folder,
        lambda: table.read().drop("changed_at"),
    )


def daily_quality(updates: DataFrame, folder: str) -> StreamJob:
    """Track daily volume, late arrivals and out-of-range values. Late updates count towards their event date."""
    flags = {
        "n_late": col("received_at")
        > col("changed_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS)),
        "n_no_customer": col("customer_id").isNull(),
        "n_bad_age": parse_cell_in_range("age").isNull(),
        "n_bad_cards": parse_cell_in_range("num_credit_card").isNull(),
        "n_bad_late_payments": parse_cell_in_range("num_of_delayed_payment").isNull(),
    }
    flagged = updates.where(col("changed_at").isNotNull()).withColumns(flags)
    daily_metrics = (
        _deduplicate_updates(flagged, to_date("changed_at").alias("change_day"), *flags)
        .groupBy("change_day")
        .agg(
            count("*").alias("n_updates"),
            *[count_if(name).alias(name) for name in flags],
        )
    )
    table = KeyedTable(
        updates.sparkSession, join_path(folder, "daily_quality"), ["change_day"]
    )
    writer = daily_metrics.writeStream.outputMode("complete").foreachBatch(
        lambda batch, _: table.overwrite(batch)
    )
    return StreamJob(writer, folder, table.read)


def customer_state(updates: DataFrame, folder: str) -> StreamJob:
    """Maintain the state used to repair a customer's next record: last salary, last valid age and modal interest rate.

    State is keyed by customer and rate, so a heavily shared customer id never builds one large state entry.
    """
    parsed = _deduplicate_updates(
        updates.where(col("customer_id").isNotNull()),
        col("customer_id").alias(CUSTOMER),
        "changed_at",
        parse_raw_number("monthly_inhand_salary").alias("salary"),
        parse_cell_in_range("age").alias("age"),
        parse_raw_number("interest_rate").alias("rate"),
    )
    latest_values = [
        F.max(when(col(name).isNotNull(), struct(*UPDATE_ORDER, name))).alias(name)
        for name in ("salary", "age")
    ]
    state_by_rate = parsed.groupBy(CUSTOMER, "rate").agg(
        count("*").alias("votes"), *latest_values
    )
    table = KeyedTable(
        updates.sparkSession, join_path(folder, "customer_state"), [CUSTOMER, "rate"]
    )

    def read_customer_state() -> DataFrame:
        return (
            table.read()
            .groupBy(CUSTOMER)
            .agg(
                F.sum("votes").alias("n_updates"),
                F.max("salary")["salary"].alias("last_salary"),
                F.max("age")["age"].alias("last_valid_age"),
                mode_from_counts(col("rate"), col("votes"))["value"].alias(
                    "usual_rate"
                ),
            )
        )

    def upsert(batch: DataFrame, _: int) -> None:
        table.upsert(batch)

    return StreamJob(
        state_by_rate.writeStream.outputMode("update").foreachBatch(upsert),
        folder,
        read_customer_state,
    )


def maintain_score_counts(
    updates: DataFrame, history: DataFrame, folder: str
) -> StreamJob:
    """Maintain customer counts by score class: each customer's modal score in the raw labelled `history` and updates.

    The history is aggregated once, on the first run, into a narrow table of votes per customer and score. Each
    micro-batch upserts the votes of its own customers only, and applies the resulting deltas to the class counts.
    """
    spark = updates.sparkSession
    votes_table = KeyedTable(spark, join_path(folder, "votes"), ["customer_id"])
    counts_table = KeyedTable(spark, join_path(folder, "figures"), [SCORE])
    if not votes_table.exists():
        votes_table.overwrite(_aggregate_votes(_to_votes(history, "history")))
    if not counts_table.exists():
        counts_table.overwrite(_compute_class_counts(votes_table.read()))

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        with materialised(votes_table.rows_like(batch)) as old_votes:
            new_votes = _aggregate_votes(
                union_by_name([old_votes, _to_votes(batch, "feed")])
            )
            # Write the counts first: if the job fails between the two writes, the replay still reads the old votes.
            counts_table.overwrite(
                _apply_count_deltas(
                    counts_table.read(),
                    _compute_class_counts(old_votes),
                    _compute_class_counts(new_votes),
                ),
                batch_id,
            )
            votes_table.upsert(new_votes, batch_id)

    score_updates = _deduplicate_updates(
        updates.where(col("customer_id").isNotNull()), "customer_id", "credit_score"
    )
    return StreamJob(
        for_each_batch(score_updates, update_counts), folder, counts_table.read
    )


def emit_identity_alerts(
    updates: DataFrame, personal: DataFrame, folder: str
) -> StreamJob:
    """Emit an alert for each update with a missing or unknown customer id, or a mismatched social security number.

    Alerts contain no names or social security numbers.
    """
    path = join_path(folder, "alerts")
    customers = personal.select(
        col(CUSTOMER).alias("customer_id"),
        _full_ssn().alias("stored_ssn"),
        lit(True).alias("is_registered"),
    )
    alert_type = (
        when(col("customer_id").isNull(), "no_customer_id")
        .when(col("is_registered").isNull(), "unknown_customer")
        .when(col("ssn") != col("stored_ssn"), "ssn_mismatch")
    )
    can_broadcast = fits_broadcast(customers)

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        checked = join_dimension(
            batch, customers, "customer_id", is_small=can_broadcast
        ).withColumn("alert", alert_type)
        alerts = checked.where(col("alert").isNotNull()).select(
            "update_id", "customer_id", "alert"
        )
        # Each batch overwrites its own partition directory, so replays are idempotent.
        alerts.write.mode("overwrite").parquet(join_path(path, f"batch={batch_id}"))

    writer = for_each_batch(
        _deduplicate_updates(updates, "customer_id", _full_ssn().alias("ssn")),
        write_alerts,
    )
    return StreamJob(
        writer,
        folder,
        lambda: updates.sparkSession.read.schema(ALERT_SCHEMA)
        .parquet(path)
        .drop("batch"),
    )


def _deduplicate_updates(updates: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `update_id` and the given columns, keeping only the first delivery of each message."""
    return updates.select("update_id", *columns).dropDuplicates(["update_id"])


def _full_ssn() -> Column:
    digits = keep_digits(col("ssn"))
    return when(length(digits) == SSN_DIGITS, digits)


def _to_votes(records: DataFrame, source: str) -> DataFrame:
    """Map each record to one `history` or `feed` vote. Null scores are kept so that the customer is still counted."""
    counts = [
        lit(int(name == source)).cast("long").alias(name)
        for name in ("history", "feed")
    ]
    return records.where(col("customer_id").isNotNull()).select(
        "customer_id", "credit_score", *counts
    )


def _aggregate_votes(votes: DataFrame) -> DataFrame:
    totals = [F.sum(source).alias(source) for source in ("history", "feed")]
    return votes.groupBy("customer_id", "credit_score").agg(*totals)


def _compute_class_counts(votes: DataFrame) -> DataFrame:
    score = col("credit_score")
    customers = votes.groupBy("customer_id").agg(
        mode_from_counts(score, col("history") + col("feed"))["value"].alias(SCORE),
        mode_from_counts(score, col("history"))["value"].alias("earlier_class"),
        (F.sum("history") == 0).alias("is_new"),
    )
    return customers.groupBy(SCORE).agg(
        count("*").alias("n_customers"),
        count_if("is_new").alias("n_new"),
        count_if(~col("is_new") & ~col(SCORE).eqNullSafe(col("earlier_class"))).alias(
            "n_moved"
        ),
    )


def _apply_count_deltas(
    totals: DataFrame, old_counts: DataFrame, new_counts: DataFrame
) -> DataFrame:
    count_columns = totals.drop(SCORE).columns
    combined = union_by_name(
        [
            totals,
            new_counts,
            old_counts.withColumns({name: -col(name) for name in count_columns}),
        ]
    )
    return (
        combined.groupBy(SCORE)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .where(col("n_customers") > 0)
    )
