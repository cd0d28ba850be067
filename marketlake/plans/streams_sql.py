"""Reference SQL for the streaming jobs: once caught up they equal their one-shot counterparts."""

from marketlake.plans.ingest_sql import PRICE_BATCH_INGEST_SQL
from marketlake.plans.prices_sql import ABNORMAL_PRICE_MOVES_SQL

PRICE_INCREMENTAL_INGEST_SQL = PRICE_BATCH_INGEST_SQL
STREAMING_OUTLIER_ALERTS_SQL = ABNORMAL_PRICE_MOVES_SQL
