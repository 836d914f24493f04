"""Plain-Python parsing of the landed message topics, straight from the rules."""

from __future__ import annotations

import datetime as dt
import json
import re

from tests.brute import load

_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _obj(value):
    if value is None:
        return None
    try:
        o = json.loads(value.decode("utf-8"))
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _str(v):
    return v if isinstance(v, str) else None


def iso_date(text):
    if not isinstance(text, str) or not _DATE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def quotes(data_dir):
    out = []
    for m in load(data_dir, "quote_messages"):
        o = _obj(m["value"])
        row = dict(partition=m["partition"], offset=m["offset"], timestamp=m["timestamp"],
                   raw=None if m["value"] is None else m["value"].decode("utf-8"),
                   malformed=o is None, ticker=None, current_price=None, change=None,
                   change_percent=None, date=None)
        if o is not None:
            row.update(ticker=_str(o.get("Ticker")), current_price=_num(o.get("Current Price")),
                       change=_num(o.get("Change")), change_percent=_num(o.get("Change (%)")),
                       date=iso_date(o.get("Date")))
        reason = None
        if row["malformed"]:
            reason = "malformed"
        elif row["current_price"] is None:
            reason = "current_price"
        elif row["change"] is None:
            reason = "change"
        elif row["change_percent"] is None:
            reason = "change_percent"
        elif row["date"] is None:
            reason = "date"
        elif row["ticker"] is not None and len(row["ticker"]) > 10:
            reason = "ticker_length"
        row["reason"] = reason
        out.append(row)
    return out


def sentiments(data_dir):
    out = []
    for m in load(data_dir, "sentiment_messages"):
        o = _obj(m["value"])
        row = dict(partition=m["partition"], offset=m["offset"], timestamp=m["timestamp"],
                   message_key=None if m["key"] is None else m["key"].decode("utf-8"),
                   malformed=o is None, date=None, stock=None, average_sentiment=None,
                   comment_count=None)
        if o is not None:
            row.update(date=_str(o.get("date")), stock=_str(o.get("stock")),
                       average_sentiment=_num(o.get("average_sentiment")),
                       comment_count=_int(o.get("comment_count")))
        out.append(row)
    return out


def version(row):
    return (row["timestamp"], row["partition"], row["offset"])
