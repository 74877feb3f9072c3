"""Hand-made sheet grids for the tests; all titles, places and values are made up."""

from crossfold.layout import GRID_SCHEMA

SHEET = "planilhas/golden.xls#Plan1"


def row(b="", c="", *rest):
    return ["", b, c, *rest]


# The golden sheet: column A blank, unlisted rows blank (absent). A trailing space is
# written explicitly as "Abril ".
GOLDEN_ROWS = {
    0: row("Relatório de vendas"),
    2: row("ÓLEO DIESEL TOTAL (m3)"),
    3: row("UN. DA FEDERAÇÃO", "(Tudo)"),
    5: row("Dados", "1994", "2021", "2022", "2023"),
    6: row("Janeiro", "9", "10.5", "20", "99"),
    7: row("fevereiro", "9", "0", "", "99"),
    8: row("Março", "9", "-3", "7.25", "99"),
    9: row("Abril ", "9", "1", "1", "99"),
    10: row("Total do Ano", "36", "8.5", "28.25", "396"),
    19: row("Novembro", "", "4", "", ""),
    20: row("Dezembro", "", "5", "5", ""),
    30: row("Vendas (mensal) GLP TOTAL (t)"),
    31: row("REGIÃO", "NORTE"),
    32: row("UN. DA FEDERAÇÃO", "PARÁ"),
    33: row("Dados", "1995", "VARIAÇÃO"),
    34: row("JANEIRO", "2", "0.5"),
    35: row("JANEIRO", "2", "n/d"),
    40: row("glp total (t)"),
}


def golden_grid(spark, sheet=SHEET, rows=GOLDEN_ROWS, copies=1):
    data = [(sheet, i, cells) for i, cells in rows.items()] * copies
    return spark.createDataFrame(data, GRID_SCHEMA)
