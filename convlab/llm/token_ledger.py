"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Each batch of changes is committed as one `Output` version containing the batch's `deltas` (a signed row per
document and tokenizer) and the updated `totals`. Both are committed atomically and each batch number is used only
once, so replaying a batch or retrying after a failure is idempotent. Only new text is tokenized: the previous
counts of deleted or updated documents are recovered from earlier deltas.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab import files
from convlab.llm import corpus
from convlab.sources.outputs import Output, Version
from convlab.sources.tables import create_empty_dataframe

TokenCounter = Callable[[Column], Column]

_GROUP_COLUMNS = ("source", "lang", "tokenizer")
_MEASURE_COLUMNS = ("n_documents", "n_bytes", "n_tokens")
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents bigint, n_bytes bigint, n_tokens bigint"
_DELTAS_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"
_JOURNAL_FILE = "journal.txt"


def count_words(text: Column) -> Column:
    """Count tokens separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


@dataclass(frozen=True)
class TokenLedger:
    """Incremental token totals. `tokenizers` maps version names to token counters, such as `SharedTokenizer.count`.

    Deltas are compacted per document after `compact_every` batches, limiting the number of tables a commit reads.
    """

    output: Output
    tokenizers: Mapping[str, TokenCounter]
    compact_every: int = 16

    def commit(
        self,
        batch_id: int,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch, or return False if it was already committed. Batch numbers must be increasing.

        `upserts` has `doc_id`, `text`, `source` and `lang`; `deletes` has `doc_id`. Existing counts for IDs in
        either input are retracted for every tokenizer version, and then the upserts are counted. Upserting an
        existing ID therefore updates its text, source or language, or recounts it with new tokenizers.

        Null text is treated as empty. A null source or language forms its own group. Deleting an unknown ID is a
        no-op. Rows with the same ID in one batch are all counted and later retracted together; rows with a null
        ID are counted but cannot be retracted. An empty batch only consumes its batch number.
        """
        if self.output.version(batch_id):
            return False
        latest = self.output.latest()
        if latest and latest.number > batch_id:
            raise ValueError(f"batch {batch_id} comes after batch {latest.number}")
        journal = self._journal(latest)
        changes = create_empty_dataframe(self.output.spark, _DELTAS_SCHEMA)
        if upserts is not None:
            changes = changes.unionByName(self._counted(upserts))
        if id_dfs := [
            df.select(corpus.doc_id()) for df in (upserts, deletes) if df is not None
        ]:
            affected_ids = id_dfs[0] if len(id_dfs) == 1 else id_dfs[0].union(id_dfs[1])
            current_counts = _sum_deltas(
                self._read(journal).join(
                    affected_ids.distinct(), "doc_id", "left_semi"
                ),
                "doc_id",
            )
            changes = changes.unionByName(
                current_counts.withColumns(
                    {name: -F.col(name) for name in _MEASURE_COLUMNS}
                )
            )

        with self.output.commit(batch_id) as version:
            deltas = version.write("deltas", changes)
            version.write(
                "totals", _sum_deltas(self.totals().unionByName(deltas.drop("doc_id")))
            )
            journal = [*journal, _relative_table_path(version, "deltas")]
            if len(journal) > self.compact_every:
                version.write("balances", _sum_deltas(self._read(journal), "doc_id"))
                journal = [_relative_table_path(version, "balances")]
            files.write_text(
                self.output.spark, version.location(_JOURNAL_FILE), "\n".join(journal)
            )
        return True

    def totals(self) -> DataFrame:
        """Return `n_documents`, `n_bytes` and `n_tokens` for each non-empty (`source`, `lang`, `tokenizer`) group."""
        latest = self.output.latest()
        return (
            latest.read("totals")
            if latest
            else create_empty_dataframe(self.output.spark, _TOTALS_SCHEMA)
        )

    def _counted(self, docs: DataFrame) -> DataFrame:
        text = F.col("text")
        token_counts = (
            F.struct(
                F.lit(name).alias("tokenizer"),
                count_tokens(text).cast("bigint").alias("n_tokens"),
            )
            for name, count_tokens in self.tokenizers.items()
        )
        return docs.select(
            corpus.doc_id(), "source", "lang", corpus.text_or_empty()
        ).select(
            "doc_id",
            F.col("source").cast("string"),
            F.col("lang").cast("string"),
            F.lit(1).alias("n_documents"),
            F.octet_length(text).alias("n_bytes"),
            F.inline_outer(F.array(*token_counts)),
        )

    def _journal(self, version: Version | None) -> list[str]:
        """Return the paths of the tables whose rows sum to each document's current counts."""
        return (
            files.read_text(
                self.output.spark, version.location(_JOURNAL_FILE)
            ).splitlines()
            if version
            else []
        )

    def _read(self, journal: list[str]) -> DataFrame:
        if not journal:
            return create_empty_dataframe(self.output.spark, _DELTAS_SCHEMA)
        return self.output.spark.read.schema(_DELTAS_SCHEMA).parquet(
            *(f"{self.output.root}/{entry}" for entry in journal)
        )


def _relative_table_path(version: Version, table: str) -> str:
    """Return the table's path relative to the output root, so that the root can be moved."""
    return "/".join(version.location(table).split("/")[-3:])


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    totals = deltas.groupBy(*keys, *_GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
    )
    return totals.filter(F.col("n_documents") != 0)
