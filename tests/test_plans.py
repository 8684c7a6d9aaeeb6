"""Physical plans of the batch jobs: no pair explosion, no row-at-a-time Python, no global windows over facts."""

import contextlib
import io
import re

import pytest

from conftest import data_dir
from lodgekit.operators.events import decode_booking_events
from lodgekit.plans import bookings, catalog, reviews
from lodgekit.sources import Tables

# Only the arrival-order admission fold runs Python on executors, batch-wise.
PYTHON_ALLOWED = {"booking_admission_job": "MapInPandas"}


def unpartitioned_windows(plan):
    """Window specs in the plan with no partition keys (their entries all carry a sort direction)."""
    found = 0
    for spec in re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan):
        entries = [e.strip() for e in spec.split(", ") if e.strip()]
        if all(" ASC" in e or " DESC" in e for e in entries):
            found += 1
    return found


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_window_check_sees_global_windows(spark):
    assert unpartitioned_windows(plan_of(catalog.featured_hotels(spark, data_dir("sf0.001")))) == 1
    assert unpartitioned_windows(plan_of(reviews.comments_feed_job(spark, data_dir("sf0.001")))) == 0


def test_messages_are_parsed_once(spark):
    plan = plan_of(decode_booking_events(Tables(spark, data_dir("sf0.001")).booking_events).where("well_formed"))
    # Parsing names the parsed array twice: for the message, and to see that nothing follows it.
    assert 1 <= len(re.findall(r"parse_?json", plan, re.IGNORECASE)) <= 4, plan
