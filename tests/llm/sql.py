import duckdb

from waferlens.llm.corpus import SCHEMAS


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).fetchall()
