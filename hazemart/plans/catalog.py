"""Publish a warehouse to SQL clients through the Spark catalog.

Each table is published as a permanent view over its directory. Spark lists the directory on every
query, whereas a catalog table's file listing is cached per session. All sessions therefore see new
writes without a refresh. With a metastore, the views also persist after the application exits.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from hazemart.operators.indicators import EXPOSURE
from hazemart.operators.refresh_log import STATUS_COLUMNS
from hazemart.session import run_in_parallel
from hazemart.sources.files import StoragePath
from hazemart.sources.store import TableStore
from hazemart.tables import DIMENSIONS, FACTS, REFRESH_LOG, Table

PUBLISHED_TABLES = (*DIMENSIONS, *FACTS, REFRESH_LOG)

# Aggregate facts by id before joining dimensions, so high-volume stations do not skew the joins.
_SERIES_YEARS_SQL = """(
        SELECT id_station, id_polluant, smallint(year(date_heure_utc)) AS annee, count(*) AS facts,
            count_if(seuil_oms_depasse) AS flagged, sum(valeur) AS value_sum,
            sum(indice_aqi) AS aqi_sum, sum(temperature_c) AS temperature_sum,
            sum(humidite_relative_pct) AS humidity_sum, max(inserted_at_utc) AS last_insert
        FROM {database}.fait_pollution_heure %s GROUP BY 1, 2, 3)
    JOIN {database}.dim_station USING (id_station)
    JOIN {database}.dim_pays USING (id_pays)
    JOIN {database}.dim_polluant USING (id_polluant)"""
_PM25_FILTER_SQL = """WHERE id_polluant IN
    (SELECT id_polluant FROM {database}.dim_polluant WHERE parameter_code = 'pm25')"""

# Unfiltered SQL versions of the `hazemart.operators.views` functions; catalog views must be SQL.
ANALYTICAL_VIEWS = {
    "vw_active_station_countries": """
        SELECT pays_code, pays_nom, active.* EXCEPT (id_pays)
        FROM (
            SELECT id_pays, count(*) AS active_station_count,
                max(datetime_last_utc) AS latest_station_measurement_utc
            FROM {database}.dim_station WHERE is_active GROUP BY id_pays) active
        JOIN {database}.dim_pays USING (id_pays)""",
    "vw_pollution_annuelle_station": f"""
        SELECT pays_nom, station_code, station_nom, annee, parameter_code, parameter_nom,
            double(sum(value_sum)) / sum(facts) AS valeur_moyenne,
            sum(aqi_sum) / sum(facts) AS aqi_moyen, sum(flagged) AS nb_depassements,
            double(sum(temperature_sum)) / sum(facts) AS temperature_moyenne_c,
            double(sum(humidity_sum)) / sum(facts) AS humidite_moyenne_pct,
            max(last_insert) AS latest_inserted_at_utc
        FROM {_SERIES_YEARS_SQL % ""} GROUP BY ALL""",
    "vw_air_indicators_active_countries": """
        SELECT pays_code, pays_nom, fact.* EXCEPT (id_pays)
        FROM {database}.fait_indicateur_air_annuel fact JOIN {database}.dim_pays USING (id_pays)
        WHERE source_active_station""",
    "vw_correlation_sante_pollution": f"""
        SELECT pays_code, pays_nom, annee, mean AS station_pm25_moyen,
            mean_aqi AS station_pm25_aqi_moyen, facts AS station_pm25_nb_mesures,
            indicator_valeur AS country_pm25_exposure,
            mean - indicator_valeur AS ecart_station_vs_pays_pm25,
            last_insert AS latest_inserted_at_utc
        FROM (
            SELECT id_pays, pays_code, pays_nom, annee, double(sum(value_sum)) / sum(facts) AS mean,
                sum(aqi_sum) / sum(facts) AS mean_aqi, sum(facts) AS facts,
                max(last_insert) AS last_insert
            FROM {_SERIES_YEARS_SQL % _PM25_FILTER_SQL} GROUP BY ALL)
        JOIN {{database}}.fait_indicateur_air_annuel USING (id_pays, annee)
        WHERE indicator_code = '{EXPOSURE.code}'""",
}
VIEWS = {
    **ANALYTICAL_VIEWS,
    "vw_etl_refresh_status": f"""
        SELECT {", ".join(STATUS_COLUMNS)} FROM {{database}}.etl_refresh_log""",
}


def publish_views(warehouse: TableStore, views: Mapping[str, str] = VIEWS) -> None:
    """Register the dimensions, facts, refresh log and views in the catalog for all sessions."""
    spark = warehouse.spark
    database = _get_quoted_database(warehouse)
    if not spark.catalog.databaseExists(database):
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {warehouse.root + '/_catalog'!r}"
        )
    tables = [table for table in PUBLISHED_TABLES if warehouse.exists(table)]
    run_in_parallel(
        spark, *[partial(_publish_table, warehouse, table) for table in tables]
    )
    statements = [
        f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(database=database)}"
        for name, query in views.items()
    ]
    run_in_parallel(spark, *[partial(spark.sql, statement) for statement in statements])


def refresh_published_table(warehouse: TableStore, table: Table) -> None:
    """Recreate a table's view to expose newly added columns. No-op if it is not published."""
    if _is_published(warehouse, table):
        _publish_table(warehouse, table)


def drop_views(warehouse: TableStore) -> None:
    """Drop the five reporting views so that clients do not query them during a rebuild."""
    spark = warehouse.spark
    database = _get_quoted_database(warehouse)
    for name in VIEWS if spark.catalog.databaseExists(database) else ():
        spark.sql(f"DROP VIEW IF EXISTS {database}.{name}")


def _publish_table(warehouse: TableStore, table: Table) -> None:
    """Create a view that casts the table's files to its declared schema.

    Columns missing from all files are null.
    """
    spark = warehouse.spark
    path = _get_qualified_path(warehouse, table)
    existing_columns = spark.read.parquet(path).columns
    select_list = ", ".join(
        f"CAST({name if name in existing_columns else 'NULL'} AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    )
    comments = {
        name: f" COMMENT {description!r}"
        for name, description in table.descriptions.items()
    }
    column_list = ", ".join(name + comments.get(name, "") for name in table.columns)
    spark.sql(
        f"""CREATE OR REPLACE VIEW {_get_quoted_database(warehouse)}.{table.name} ({column_list}) COMMENT {path!r}
        AS SELECT {select_list} FROM parquet.{_quote_identifier(path)}"""
    )


def _is_published(warehouse: TableStore, table: Table) -> bool:
    catalog = warehouse.spark.catalog
    view_name = f"{_get_quoted_database(warehouse)}.{table.name}"
    if not catalog.tableExists(view_name):
        return False
    return catalog.getTable(view_name).description == _get_qualified_path(
        warehouse, table
    )


def _get_qualified_path(warehouse: TableStore, table: Table) -> str:
    return StoragePath(warehouse.spark, warehouse.path(table)).qualified()


def _get_quoted_database(warehouse: TableStore) -> str:
    return _quote_identifier(
        warehouse.database or warehouse.spark.catalog.currentDatabase()
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
