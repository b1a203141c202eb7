"""Generate a copy of the raw tables with synthetic data quality issues for testing."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from lotcast.sources.schemas import RAW_SCHEMAS

# Non-nullable columns, in addition to each table's own ID column.
NON_NULL_COLUMNS = {
    "markets": ["product"],
    "auction_reports": ["market_id", "received_at"],
    "landed_files": ["kind", "fetched_at"],
    "weather_days": ["region_id"],
    "trade_flows": ["market_id", "flow_kind", "partner", "period_code"],
    "search_interest": ["market_id"],
    "farm_years": ["market_id", "yr"],
    "forecast_runs": ["market_id", "forecast_date", "created_at"],
    "market_periods": ["market_id", "kind", "label_text", "start_date", "end_date"],
}
CORRUPTION_FACTORS = [float("nan"), float("inf"), -float("inf"), 0.0, -1.0]
CORRUPTION_RATE = 0.02
ID_MULTIPLIER = 5_000_000_003


def _corrupt_table(
    table_name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    # Rows that share an ID must remain identical, so deduplicate first and add duplicates after corrupting values.
    table = table.take(np.unique(table[0].to_numpy(), return_index=True)[1])

    def sample_row_mask() -> np.ndarray:
        return rng.random(len(table)) < CORRUPTION_RATE

    columns = {}
    for column_index, field in enumerate(table.schema):
        values = table[field.name]
        if field.name.endswith("_id"):
            values = pc.multiply(values, ID_MULTIPLIER)
        if pa.types.is_floating(field.type):
            values = pc.multiply(
                values,
                np.where(
                    sample_row_mask(), rng.choice(CORRUPTION_FACTORS, len(table)), 1.0
                ),
            )
        if column_index > 0 and field.name not in NON_NULL_COLUMNS.get(table_name, ()):
            values = pc.if_else(sample_row_mask(), pa.scalar(None, field.type), values)
        columns[field.name] = values
    row_indices = np.arange(len(table))
    if table_name in ("auction_reports", "forecast_runs"):
        row_indices = np.concatenate([row_indices, row_indices[sample_row_mask()]])
    return pa.table(columns).take(rng.permutation(row_indices))


def write_dirty_copy(source_dir: str, target_dir: Path, seed: int = 7) -> None:
    """Copy the tables in random row order, with 64-bit IDs, duplicates, nulls, NaN, infinities, zeros and negatives."""
    rng = np.random.default_rng(seed)
    for table_name in RAW_SCHEMAS:
        table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
        pq.write_table(
            _corrupt_table(table_name, table, rng), target_dir / f"{table_name}.parquet"
        )
