"""Identifier quoting of the stock table read (no database is started in tests)."""

from plantrack.sources.jdbc import STOCK_DB_COLUMNS, quote, stock_query


def test_quotes_names_with_spaces():
    assert quote("BASE CND") == '"BASE CND"'
    assert quote("BASE CND", ("[", "]")) == "[BASE CND]"
    assert quote('a"b') == '"a""b"'


def test_stock_query_renames_entry_date():
    q = stock_query("BASE CND", STOCK_DB_COLUMNS)
    assert q.startswith('(SELECT "record_id" AS "record_id"')
    assert '"Data Entrada" AS "entered_on"' in q
    assert q.endswith('FROM "BASE CND") stock')
