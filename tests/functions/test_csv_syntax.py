"""Tests for CSV parsing and validation. All malformed lines are synthetic."""

from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions import csv_syntax
from tests.support import collect_tuples

PAYMENTS_SCHEMA = schema.SCHEMAS[schema.PAYMENTS]

SPLIT_CASES = {
    "a,b": ["a", "b"],
    ",": ["", ""],
    '"",""""': ["", '"'],
    '"a,b", c ': ["a,b", " c "],
    'in"side, "late"': ['in"side', ' "late"'],
    '"ends in \\",x': ["ends in \\", "x"],
    '"🚗",': ["🚗", ""],
    '"' + '""x' * 50_000 + '"': ['"x' * 50_000],
    '"unclosed': None,
    '"closed"late,x': None,
    'x,"doubled""': None,
}

VALIDATION_CASES = {
    "1,2,3.5,2020-02-29,Pago": None,
    '"-1","","-0.50","",""': None,
    "999999999999999999,,9999999999999999.99,0001-01-01, any text ": None,
    "pagamento_id,apolice_id,valor,data_vencimento,status": "cabecalho",
    '1,2,3,2020-01-01,"Pago': "aspas",
    "": "campos",
    "1,2,3,50,2020-01-01,Pago": "campos",
    ",2,3,2020-01-01,Pago": "sem_id",
    '"",2,3,2020-01-01,Pago': "sem_id",
    '1,2,"3,50",2020-01-01,Pago': "tipo",
    "1,2,3.505,2020-01-01,Pago": "tipo",
    "1,2,3.,2020-01-01,Pago": "tipo",
    "1,2,1e3,2020-01-01,Pago": "tipo",
    "1, 2,3,2020-01-01,Pago": "tipo",
    "1000000000000000000,2,3,2020-01-01,Pago": "tipo",
    "1,2,3,01/02/2020,Pago": "tipo",
    "1,2,3,2020-1-2,Pago": "tipo",
}


def evaluate(spark, lines, expression):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return dict(collect_tuples(df.select("line", expression)))


def test_fields_are_split_and_unquoted(spark):
    line = F.col("line")
    fields = F.when(csv_syntax.is_well_quoted(line), csv_syntax.fields(line))
    assert evaluate(spark, SPLIT_CASES, fields) == SPLIT_CASES


def test_invalid_lines_have_expected_rejection_reason(spark):
    line = F.col("line")
    reason = csv_syntax.rejection_reason(line, PAYMENTS_SCHEMA)
    validation_error = F.when(~csv_syntax.is_record(line, PAYMENTS_SCHEMA), reason)
    assert evaluate(spark, VALIDATION_CASES, validation_error) == VALIDATION_CASES


def test_date_pattern_matches_only_valid_dates(spark):
    year = F.expr("id div 462")
    month = F.expr("id div 33 % 14")
    day = F.expr("id % 33")
    text = F.concat_ws(
        "-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")
    )
    is_valid = text.try_cast("date").isNotNull() & (year > 0)
    candidates = spark.range(2_500 * 462)
    assert candidates.filter(
        csv_syntax.matches_fully(text, csv_syntax.DATE) != is_valid
    ).isEmpty()
