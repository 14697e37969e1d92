"""Job entry points: each takes a Spark session and the folder holding the tables.

``job(spark, path, ...)`` reads the tables it needs from ``path`` (one Parquet
file or folder per table, named after the table) and returns the job's result as
a DataFrame.  Jobs that write tables take an ``out`` folder; without one they
write under a new folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rentflow.operators import posting as posting_rules
from rentflow.plans import (
    accounts,
    activity,
    approx,
    checks,
    fleet,
    history,
    identity,
    models,
    nightly,
    postings,
    reports,
    returns,
    rules,
)
from rentflow.session import output_dir, work_dir
from rentflow.sources import feeds, loading
from rentflow.sources.tables import Tables, load_tables
from rentflow.streaming import alerts
from rentflow.streaming import posting as stream_posting


def _db(spark: SparkSession, path: str) -> Tables:
    return load_tables(spark, path)


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or work_dir(spark, name)


# Loading and feeds


def load_rental_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Validate keys of the ten rental tables, quarantine bad rows and write clean tables."""
    _run, counts = loading.load_rental_tables(spark, path, _out(spark, out, "load_rental_tables"))
    return counts


def clean_request_feed(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Collapse repeated deliveries of both feeds and quarantine requests that cannot be posted."""
    return feeds.clean_request_feed(_db(spark, path), _out(spark, out, "clean_request_feed"))


# Reports


def report_product_rentals(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per product: stock, units ever rented and units on overdue documents."""
    return reports.report_product_rentals(_db(spark, path), as_of)


def report_renter_accounts(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per renter: documents, billing, payments, overdue rows, penalty and goods still out."""
    return reports.report_renter_accounts(_db(spark, path), as_of)


def report_top_products(spark: SparkSession, path: str) -> DataFrame:
    """Products with the greatest total agreed rental days, ties kept."""
    return reports.report_top_products(_db(spark, path))


def report_top_renters(spark: SparkSession, path: str) -> DataFrame:
    """Renters with the most documents, ties kept."""
    return reports.report_top_renters(_db(spark, path))


def report_top_categories(spark: SparkSession, path: str) -> DataFrame:
    """Category names with the most documents, ties kept."""
    return reports.report_top_categories(_db(spark, path))


def nightly_reports(spark: SparkSession, path: str, out: str | None = None,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """All five reports for one report time, replacing those of the last run; rows per report."""
    return nightly.nightly_reports(_db(spark, path), out or output_dir(spark, "nightly_reports"), as_of)


def close_business_day(spark: SparkSession, path: str, out: str | None = None,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Post both feeds and write the reports on the result, replacing the last run; rows and totals per report."""
    return nightly.close_business_day(_db(spark, path), out or output_dir(spark, "close_business_day"), as_of)


# Posting


def post_payments(spark: SparkSession, path: str, out: str | None = None,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Post the payment feed in seq order; writes payments, document dates and refusals."""
    return postings.post_payments(_db(spark, path), _out(spark, out, "post_payments"), as_of)


def post_lines(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Post the line feed in seq order; writes stock, lines and refusals."""
    return postings.post_lines(_db(spark, path), _out(spark, out, "post_lines"))


def post_ledger(spark: SparkSession, path: str, out: str | None = None,
                as_of: dt.datetime | None = None) -> DataFrame:
    """Post both feeds as one mixed feed in seq order; writes every changed table and refusals."""
    return postings.post_ledger(_db(spark, path), _out(spark, out, "post_ledger"), as_of)


def post_payments_all_or_nothing(spark: SparkSession, path: str, out: str | None = None,
                                 as_of: dt.datetime | None = None) -> DataFrame:
    """Post the payment batch only if every request in it would be accepted."""
    return postings.post_payments_all_or_nothing(
        _db(spark, path), _out(spark, out, "post_payments_all_or_nothing"), as_of)


def post_lines_all_or_nothing(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Post the line batch only if every request in it would be accepted."""
    return postings.post_lines_all_or_nothing(_db(spark, path), _out(spark, out, "post_lines_all_or_nothing"))


def refusal_summary(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Mixed-feed posting outcomes counted by request kind and status."""
    result = posting_rules.post_ledger(_db(spark, path), as_of)
    return postings.refusal_summary(result.outcomes)


def stock_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Per article: stock plus held units before and after posting the line feed."""
    db = _db(spark, path)
    result = posting_rules.post_lines(db)
    return postings.stock_reconciliation(db, result.tables)


# Rules one request at a time


def amount_due(spark: SparkSession, path: str) -> DataFrame:
    """Amount due per document on the lines."""
    return rules.amount_due(_db(spark, path))


def check_already_paid(spark: SparkSession, path: str) -> DataFrame:
    """Requests whose document already has a recorded payment."""
    return rules.check_already_paid(_db(spark, path))


def check_doc_exists(spark: SparkSession, path: str) -> DataFrame:
    """Payment requests whose document exists or not."""
    return rules.check_doc_exists(_db(spark, path))


def check_amount(spark: SparkSession, path: str) -> DataFrame:
    """Payment requests against their document's amount due."""
    return rules.check_amount(_db(spark, path))


def previous_quantity(spark: SparkSession, path: str) -> DataFrame:
    """Line requests with the quantity their document already holds."""
    return rules.previous_quantity(_db(spark, path))


def check_stock(spark: SparkSession, path: str) -> DataFrame:
    """Line requests judged alone against stock."""
    return rules.check_stock(_db(spark, path))


def price_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored lines repriced at the current tariff."""
    return rules.price_lines(_db(spark, path))


def change_images(spark: SparkSession, path: str) -> DataFrame:
    """Old and new line images of each line request."""
    return rules.change_images(_db(spark, path))


# Checks


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    """Rows per foreign key whose value has no parent row."""
    return checks.orphan_references(_db(spark, path))


def document_state_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Documents whose dates contradict each other or their payment record."""
    return checks.document_state_anomalies(_db(spark, path))


def payment_mismatches(spark: SparkSession, path: str) -> DataFrame:
    """Recorded payments that differ from the amount due."""
    return checks.payment_mismatches(_db(spark, path))


def category_disagreements(spark: SparkSession, path: str) -> DataFrame:
    """Rows whose category disagrees with their parent's."""
    return checks.category_disagreements(_db(spark, path))


def price_list_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Per price list: tariffs, gaps and documents using it."""
    return checks.price_list_coverage(_db(spark, path))


def shared_phone_renters(spark: SparkSession, path: str) -> DataFrame:
    """Phone numbers used by several renters."""
    return checks.shared_phone_renters(_db(spark, path))


def category_matching_items(spark: SparkSession, path: str) -> DataFrame:
    """Per category, the tariffs on its lists that carry the same category."""
    return checks.category_matching_items(_db(spark, path))


def unpriced_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines without a total and why."""
    return checks.unpriced_lines(_db(spark, path))


def negative_stock_products(spark: SparkSession, path: str) -> DataFrame:
    """Products with negative or missing stock."""
    return checks.negative_stock_products(_db(spark, path))


def renters_without_documents(spark: SparkSession, path: str) -> DataFrame:
    """Renters that never had a document."""
    return checks.renters_without_documents(_db(spark, path))


def products_never_rented(spark: SparkSession, path: str) -> DataFrame:
    """Products on no rental line."""
    return checks.products_never_rented(_db(spark, path))


def documents_without_lines(spark: SparkSession, path: str) -> DataFrame:
    """Documents with no lines and their state."""
    return checks.documents_without_lines(_db(spark, path))


# Activity


def renter_names(spark: SparkSession, path: str) -> DataFrame:
    """Display name and subtype of every renter."""
    return activity.renter_names(_db(spark, path))


def documents_out(spark: SparkSession, path: str) -> DataFrame:
    """Documents issued and not yet returned."""
    return activity.documents_out(_db(spark, path))


def overdue_documents(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Documents returned late or still out past due."""
    return activity.overdue_documents(_db(spark, path), as_of)


def late_penalty_lines(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Late penalty per line of overdue documents."""
    return activity.late_penalty_lines(_db(spark, path), as_of)


def product_labels(spark: SparkSession, path: str) -> DataFrame:
    """The two printed labels of each product."""
    return activity.product_labels(_db(spark, path))


def payable_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents that can be paid now."""
    return activity.payable_documents(_db(spark, path))


def renter_balances(spark: SparkSession, path: str) -> DataFrame:
    """Billed, paid and open balance per renter."""
    return activity.renter_balances(_db(spark, path))


def unpaid_documents_aging(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Unpaid returned documents by age bucket."""
    return activity.unpaid_documents_aging(_db(spark, path), as_of)


def revenue_by_category_month(spark: SparkSession, path: str) -> DataFrame:
    """Billed totals per document category and month of issue."""
    return activity.revenue_by_category_month(_db(spark, path))


def rentals_by_manufacturer(spark: SparkSession, path: str) -> DataFrame:
    """Units and revenue per manufacturer, spelling variants merged."""
    return activity.rentals_by_manufacturer(_db(spark, path))


def daily_issues_returns(spark: SparkSession, path: str) -> DataFrame:
    """Documents issued, returned and returned late per day."""
    return activity.daily_issues_returns(_db(spark, path))


def product_utilization(spark: SparkSession, path: str) -> DataFrame:
    """Units out versus units in stock per product."""
    return activity.product_utilization(_db(spark, path))


def late_return_rate_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Share of returns that came back late per renter category."""
    return activity.late_return_rate_by_category(_db(spark, path))


def top_products_by_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Ten products with the greatest billed total, ties kept."""
    return activity.top_products_by_revenue(_db(spark, path))


def top_renters_by_penalty(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Ten renters owing the greatest late penalty, ties kept."""
    return activity.top_renters_by_penalty(_db(spark, path), as_of)


def rank_renters_by_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every renter ranked by number of documents."""
    return activity.rank_renters_by_documents(_db(spark, path))


# Invoices, statements and fleet planning


def issue_invoices(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write one invoice, with its lines, for every document that can be paid."""
    return accounts.issue_invoices(_db(spark, path), _out(spark, out, "issue_invoices"))


def renter_statements(spark: SparkSession, path: str) -> DataFrame:
    """Charges and payments of every renter in order of time, with running balance."""
    return accounts.renter_statements(_db(spark, path))


def peak_units_out(spark: SparkSession, path: str) -> DataFrame:
    """Most units of each product ever out at one moment, and since when."""
    return fleet.peak_units_out(_db(spark, path))


def products_rented_together(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of products on the same document, with their lift."""
    return fleet.products_rented_together(_db(spark, path))


def stock_movements(spark: SparkSession, path: str) -> DataFrame:
    """Units reserved and released per article and day by accepted line requests."""
    return fleet.stock_movements(_db(spark, path))


# Streams


def _stream_dirs(spark: SparkSession, name: str, state_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = work_dir(spark, name) if state_dir is None or checkpoint is None else None
    return state_dir or f"{base}/state", checkpoint or f"{base}/checkpoint"


def stream_post_payments(spark: SparkSession, path: str, state_dir: str | None = None,
                         checkpoint: str | None = None, as_of: dt.datetime | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Post the payment feed read as a stream; state and effects survive restarts."""
    state, ckpt = _stream_dirs(spark, "stream_post_payments", state_dir, checkpoint)
    return stream_posting.stream_post_payments(spark, path, state, ckpt, as_of, max_files_per_trigger)


def stream_post_lines(spark: SparkSession, path: str, state_dir: str | None = None,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Post the line feed read as a stream; stock and holdings carry across batches and restarts."""
    state, ckpt = _stream_dirs(spark, "stream_post_lines", state_dir, checkpoint)
    return stream_posting.stream_post_lines(spark, path, state, ckpt, max_files_per_trigger)


def stream_post_ledger(spark: SparkSession, path: str, state_dir: str | None = None,
                       checkpoint: str | None = None, as_of: dt.datetime | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Post both feeds read as one stream with a single writer."""
    state, ckpt = _stream_dirs(spark, "stream_post_ledger", state_dir, checkpoint)
    return stream_posting.stream_post_ledger(spark, path, state, ckpt, as_of, max_files_per_trigger)


def stream_refusal_counts(spark: SparkSession, path: str, state_dir: str | None = None,
                          checkpoint: str | None = None, as_of: dt.datetime | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of refused requests of the posting stream, per kind and reason."""
    state, ckpt = _stream_dirs(spark, "stream_refusal_counts", state_dir, checkpoint)
    return stream_posting.stream_refusal_counts(spark, path, state, ckpt, as_of, max_files_per_trigger)


def stream_stock_levels(spark: SparkSession, path: str, state_dir: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Availability per article maintained from the posted line stream."""
    state, ckpt = _stream_dirs(spark, "stream_stock_levels", state_dir, checkpoint)
    return stream_posting.stream_stock_levels(spark, path, state, ckpt, max_files_per_trigger)


def stream_dedupe_requests(spark: SparkSession, path: str, out: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each request of both feeds exactly once, repeated deliveries dropped."""
    state, ckpt = _stream_dirs(spark, "stream_dedupe_requests", out, checkpoint)
    return stream_posting.stream_dedupe_requests(spark, path, state, ckpt, max_files_per_trigger)


# Approximate summaries, samples, clusters and models


def approx_distinct_renters_per_category(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct renters on the documents of each category."""
    return approx.approx_distinct_renters_per_category(_db(spark, path))


def approx_rental_hours_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rental hours per category."""
    return approx.approx_rental_hours_quantiles(_db(spark, path))


def approx_heavy_hitter_articles(spark: SparkSession, path: str) -> DataFrame:
    """Articles on at least one percent of all rental lines."""
    return approx.approx_heavy_hitter_articles(_db(spark, path))


def approx_distinct_products_per_month(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct products rented per month of issue."""
    return approx.approx_distinct_products_per_month(_db(spark, path))


def sample_documents_for_audit(spark: SparkSession, path: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of documents."""
    return approx.sample_documents_for_audit(_db(spark, path), fraction, seed)


def renter_identity_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Renters linked by shared phone or address, grouped transitively."""
    return identity.renter_identity_clusters(_db(spark, path))


def predict_late_return(spark: SparkSession, path: str, holdout: DataFrame | None = None) -> DataFrame:
    """Late-return probability of every issued document."""
    return models.predict_late_return(_db(spark, path), holdout)


def forecast_article_demand(spark: SparkSession, path: str, horizon_weeks: int = 4) -> DataFrame:
    """Units per article expected in each of the coming weeks."""
    return models.forecast_article_demand(_db(spark, path), horizon_weeks)


def payment_anomaly_scores(spark: SparkSession, path: str) -> DataFrame:
    """How unusual each recorded payment and payment request looks."""
    return models.payment_anomaly_scores(_db(spark, path))


def renter_late_history(spark: SparkSession, path: str) -> DataFrame:
    """Returned documents, late returns and days late per renter."""
    return activity.renter_late_history(_db(spark, path))


# Follow-up of posting, customers and returns


def renter_statement_summary(spark: SparkSession, path: str) -> DataFrame:
    """Opening balance, charges, payments and closing balance per renter and year."""
    return accounts.renter_statement_summary(_db(spark, path))


def plan_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Units that renters asked for and still lack after posting, and how many to buy."""
    return history.plan_purchases(_db(spark, path))


def document_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every version of each document that posting produces."""
    return history.document_versions(_db(spark, path))


def merge_duplicate_renters(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merge the records of each customer into one and write the tables that change."""
    return identity.merge_duplicate_renters(_db(spark, path), _out(spark, out, "merge_duplicate_renters"))


def expected_returns(spark: SparkSession, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """For every document still out, the date by which its goods are as likely back as not."""
    return returns.expected_returns(_db(spark, path), as_of)


def stream_overdue_alerts(spark: SparkSession, path: str, state_dir: str | None = None, checkpoint: str | None = None,
                          as_of: dt.datetime | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert, with the renter's contact, for every document that passed its due time with goods out."""
    state, ckpt = _stream_dirs(spark, "stream_overdue_alerts", state_dir, checkpoint)
    return alerts.stream_overdue_alerts(spark, path, state, ckpt, as_of, max_files_per_trigger)
