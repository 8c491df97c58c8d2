"""Shorten client addresses, so that old logs no longer tell visitors apart."""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4 = r"^(\d{1,3}\.){3}\d{1,3}$"


def _first_48_bits(text: str | None) -> str | None:
    try:
        if text is None or "%" in text:
            return None
        return str(ipaddress.IPv6Network((text, 48), strict=False).network_address)
    except ValueError:
        return None


def shortened_ipv6(texts: pd.Series) -> pd.Series:
    """The first 48 bits of IPv6 addresses in their shortest form; null for other text."""
    return texts.map({text: _first_48_bits(text) for text in texts.unique()})


def shortened_address(ip: Column) -> Column:
    """An IPv4 address with its last number 0, or an IPv6 address cut to 48 bits.

    Any other text gives null. Addresses that are short already stay as they are.
    """
    numbers = F.split(ip, r"\.")
    is_ipv4 = ip.rlike(IPV4) & F.forall(numbers, lambda n: n.try_cast("int") <= 255)
    # Only addresses that are not IPv4 pass through Python.
    others = F.pandas_udf(shortened_ipv6, "string")(F.when(~is_ipv4, ip))
    return F.when(is_ipv4, F.regexp_replace(ip, r"\d+$", "0")).otherwise(others)
