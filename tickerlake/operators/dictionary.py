"""The tracked-ticker dictionary, compiled into patterns and literal maps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.text import fold_case, whole_word_pattern


def company_name_lookup(tickers: DataFrame) -> DataFrame:
    """One row per company name, compared ignoring case.

    ``company_key`` is the lower-cased name; the ticker and ord are those of
    the entry with the smallest ord, so a name shared by several tickers
    resolves to the earliest one.  A final sigma counts as any other sigma.
    """
    return (tickers
            .groupBy(fold_case("company").alias("company_key"))
            .agg(F.min_by("ticker", "ord").alias("ticker"),
                 F.min("ord").alias("ord")))


@dataclass(frozen=True)
class TickerDictionary:
    """Dictionary entries in ``ord`` order, held on the driver.

    The dictionary lists the tracked securities; it does not grow with the data.
    """

    entries: tuple[tuple[int, str, str], ...]
    name_keys: tuple[tuple[str, str, int], ...]  # (company_key, ticker, ord)

    @classmethod
    def load(cls, tickers: DataFrame) -> "TickerDictionary":
        rows = tickers.select("ord", "ticker", "company",
                              fold_case("company").alias("company_key")).collect()
        rows = sorted(rows, key=lambda r: r.ord)
        # Lowest ord per lower-cased name (the rows are already in ord order).
        first: dict[str, tuple[str, int]] = {}
        for r in rows:
            first.setdefault(r.company_key, (r.ticker, r.ord))
        keys = sorted(((k, t, o) for k, (t, o) in first.items()), key=lambda e: e[2])
        return cls(tuple((r.ord, r.ticker, r.company) for r in rows), tuple(keys))

    @property
    def symbols(self) -> list[str]:
        return [t for _, t, _ in self.entries]

    @property
    def companies(self) -> list[str]:
        return [c for _, _, c in self.entries]

    def symbol_pattern(self) -> str:
        """Case-sensitive whole-word pattern of the symbols, in ord order."""
        return whole_word_pattern(self.symbols)

    def company_pattern(self) -> str:
        """Case-insensitive whole-word pattern of the company names."""
        return whole_word_pattern(self.companies, ignore_case=True)

    def company_map(self) -> Column:
        """Literal map ``fold_case(company) -> ticker`` (lowest ord wins)."""
        if not self.name_keys:
            return F.create_map().cast("map<string,string>")
        return F.map_from_arrays(
            F.array(*[F.lit(k) for k, _, _ in self.name_keys]),
            F.array(*[F.lit(t) for _, t, _ in self.name_keys]))

    def ord_map(self) -> Column:
        """Literal map ``ticker -> ord``."""
        if not self.entries:
            return F.create_map().cast("map<string,int>")
        return F.map_from_arrays(
            F.array(*[F.lit(t) for _, t, _ in self.entries]),
            F.array(*[F.lit(o) for o, _, _ in self.entries]))

    def to_df(self, spark: SparkSession) -> DataFrame:
        """The entries as a DataFrame."""
        return spark.createDataFrame(list(self.entries),
                                     "ord int, ticker string, company string")
