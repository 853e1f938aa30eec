"""Entry points that run the streaming jobs over the historical data in ``book_dir``.

Each replays the stored tables as streams and returns the result once all input is processed. Job
state is stored in ``output_dir``: rerunning with the same directory resumes after the last
completed micro-batch. If it is omitted, the job starts fresh in the shared scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.arithmetic import cast_decimals_to_double
from coverbook.schema import CLAIM_CHANGES, CLAIMS, PAYMENTS, POLICY_CHANGES
from coverbook.sources import files
from coverbook.sources.book import REPORTING_DATE, Book
from coverbook.sources.delivery import restore_delivery
from coverbook.sources.scratch import scratch_folder
from coverbook.streaming import billing, changes, claims, feeds, watchlist
from coverbook.streaming.job import StreamJob


def _run_replay(job: StreamJob, book: Book, *tables: str) -> DataFrame:
    streams = (feeds.replay_table(book, table, job.folder) for table in tables)
    return cast_decimals_to_double(job.catch_up(*streams))


def stream_csv_ingest(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate instalments from the archived CSV files, a few files per batch."""
    folder = output_dir or scratch_folder(spark, "ingest")
    archive = Book(spark, book_dir).csv_lines
    input_dir = files.join(folder, feeds.REPLAY_INPUT_DIR)
    delivery = restore_delivery(
        archive, [PAYMENTS], input_dir, min_parts=feeds.REPLAY_BATCHES
    )
    lines = delivery.arriving_lines(
        PAYMENTS, feeds.batch_size(delivery.lines(PAYMENTS))
    )
    return cast_decimals_to_double(billing.PaymentIngest(spark, folder).catch_up(lines))


def stream_lapse_monitor(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return the lapse risk band of every active policy that has been billed."""
    book = Book(spark, book_dir)
    folder = output_dir or scratch_folder(spark, "lapse")
    job = billing.LapseMonitor(book.policies, folder, as_of)
    return _run_replay(job, book, PAYMENTS)


def stream_default_rate_windows(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the default rate per line of business over four-week sliding windows."""
    book = Book(spark, book_dir)
    folder = output_dir or scratch_folder(spark, "default-rates")
    job = billing.DefaultRateWindows(book.policies, folder)
    return _run_replay(job, book, PAYMENTS)


def stream_paid_claims_by_month(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the count and amount of paid claims per loss month."""
    folder = output_dir or scratch_folder(spark, "months")
    job = claims.PaidClaimsByMonth(spark, folder)
    return _run_replay(job, Book(spark, book_dir), CLAIMS)


def stream_claim_bursts(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the bursts of closely spaced claims for each policy."""
    folder = output_dir or scratch_folder(spark, "bursts")
    job = claims.ClaimBursts(spark, folder)
    return _run_replay(job, Book(spark, book_dir), CLAIMS)


def stream_claims_after_default(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return claims for losses that occurred soon after a payment default on the policy."""
    folder = output_dir or scratch_folder(spark, "after-default")
    job = claims.ClaimsAfterDefault(spark, folder)
    return _run_replay(job, Book(spark, book_dir), CLAIMS, PAYMENTS)


def stream_customer_risk_watchlist(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten highest-risk customers in each state."""
    book = Book(spark, book_dir)
    folder = output_dir or scratch_folder(spark, "watchlist")
    job = watchlist.RiskWatchlist(book.customers, book.policies, folder)
    return _run_replay(job, book, CLAIMS, PAYMENTS)


def stream_claim_current_state(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current state and a history summary for each claim in the change feed."""
    folder = output_dir or scratch_folder(spark, "claim-states")
    job = changes.ClaimStates(spark, folder)
    return _run_replay(job, Book(spark, book_dir), CLAIM_CHANGES)


def stream_loss_ratio_by_line(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the loss ratio per line of business after applying all claim changes."""
    book = Book(spark, book_dir)
    folder = output_dir or scratch_folder(spark, "loss-ratio")
    job = changes.LossRatioByLine(book.policies, book.claims, folder)
    return _run_replay(job, book, CLAIM_CHANGES)


def stream_customer_ltv(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's lifetime value after applying all policy changes."""
    book = Book(spark, book_dir)
    folder = output_dir or scratch_folder(spark, "values")
    job = changes.CustomerValues(book.policies, folder)
    return _run_replay(job, book, POLICY_CHANGES)
