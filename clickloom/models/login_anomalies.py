"""Login anomaly scoring based on each account's history of IP addresses, login times and failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log2,
    pmod,
    when,
)

from clickloom.analyses.logins import is_failure
from clickloom.functions.predicates import all_not_null
from clickloom.functions.times import DAY, HOUR, SHOP_UTC_OFFSET, floor_div
from clickloom.operators.skew import find_hot_keys, salted_join
from clickloom.sinks.outputs import write_table

TIME_BUCKET_SECONDS = 4 * HOUR
TIME_BUCKET_COLUMNS = [f"band_{number}" for number in range(DAY // TIME_BUCKET_SECONDS)]
PROFILE_COLUMNS = ["addresses", "failures", *TIME_BUCKET_COLUMNS]

# Pseudo-count of logins used to smooth an account's rates towards the average across accounts.
PRIOR_LOGINS = 5

# Lower bound on probabilities, which keeps every surprisal finite.
MIN_PROBABILITY = 1e-6


def fit_profiles(logins: DataFrame, path: str) -> None:
    """Write counts per account and IP (``addresses``), account totals (``accounts``) and accounts per IP (``sharing``)."""
    conditions = {"logins": lit(True), "failures": is_failure()} | {
        name: _time_of_day_bucket() == i for i, name in enumerate(TIME_BUCKET_COLUMNS)
    }
    by_address = _prepare_login_attempts(logins).groupBy("user_id", "address")
    addresses = write_table(
        by_address.agg(
            *(count_if(cond).alias(name) for name, cond in conditions.items())
        ),
        f"{path}/addresses",
    )
    accounts = addresses.groupBy("user_id").agg(
        count("*").alias("addresses"), *(F.sum(name).alias(name) for name in conditions)
    )
    write_table(accounts, f"{path}/accounts")
    write_table(
        addresses.groupBy("address").agg(count("*").alias("sharers")), f"{path}/sharing"
    )


def score_logins(logins: DataFrame, path: str) -> DataFrame:
    """Score each login attempt against the saved profiles.

    ``score`` is the total surprisal, in bits, of the attempt's IP address, time of day and outcome. Accounts with
    little history are smoothed towards the average across accounts.
    """
    read_parquet = logins.sparkSession.read.parquet
    accounts, addresses, sharing = (
        read_parquet(f"{path}/{name}") for name in ("accounts", "addresses", "sharing")
    )
    mean_rates = (
        avg(col(name) / col("logins")).alias(name) for name in PROFILE_COLUMNS
    )
    global_stats = (
        accounts.agg(*mean_rates, F.sum("addresses").alias("links"))
        .fillna(0, "links")
        .fillna(0.5)
        .first()
    )

    def count_or_zero(name: str) -> Column:
        return coalesce(name, lit(0))

    def smoothed_rate(name: str) -> Column:
        return (count_or_zero(name) + PRIOR_LOGINS * global_stats[name]) / (
            count_or_zero("logins") + PRIOR_LOGINS
        )

    # P(account uses a new IP) * P(this particular IP): a widely shared gateway is far more likely than another
    # user's home IP. An account with no history has no baseline, so its address surprisal is 0.
    new_address_probability = (
        smoothed_rate("addresses")
        * (count_or_zero("sharers") + 1)
        / (global_stats.links + 1)
    )
    probabilities = {
        "address_surprise": when(col("logins").isNull(), 1).otherwise(
            coalesce(col("address_logins") / col("logins"), new_address_probability)
        ),
        "hour_surprise": array(*map(smoothed_rate, TIME_BUCKET_COLUMNS))[
            _time_of_day_bucket()
        ],
        "outcome_surprise": when(is_failure(), smoothed_rate("failures")).otherwise(
            1 - smoothed_rate("failures")
        ),
    }
    surprisals = {
        name: log2(1 / greatest(probability, lit(MIN_PROBABILITY)))
        for name, probability in probabilities.items()
    }

    attempts = enriched = _prepare_login_attempts(logins)
    known_addresses = addresses.select(
        "user_id", "address", col("logins").alias("address_logins")
    )
    for lookup, join_keys in (
        (known_addresses, ["user_id", "address"]),
        (accounts, ["user_id"]),
        (sharing, ["address"]),
    ):
        enriched = salted_join(
            enriched, lookup, join_keys, "left", find_hot_keys(attempts, join_keys)
        )
    return enriched.select(
        *logins.columns,
        col("address_logins").isNull().alias("new_address"),
        *(surprisal.alias(name) for name, surprisal in surprisals.items()),
        sum(surprisals.values()).alias("score"),
    )


def _prepare_login_attempts(logins: DataFrame) -> DataFrame:
    attempts = logins.where(
        col("event_type").isin("success", "fail") & all_not_null("user_id", "epoch_s")
    )
    return attempts.withColumn("address", coalesce("ip", lit("")))


def _time_of_day_bucket() -> Column:
    return floor_div(
        pmod(col("epoch_s") % DAY + SHOP_UTC_OFFSET, lit(DAY)), TIME_BUCKET_SECONDS
    ).cast("int")
