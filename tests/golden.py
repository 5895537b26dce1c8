"""Small hand-made tables with known answers, as delimited text in the
layout of the delimited exports (``→`` marks a tab)."""

from __future__ import annotations

import os

# The rows are made up for the tests.
TEXT_TABLES = {
    "demography": """\
1→0→0→1→10000000001→101→1
2→0→7364→2→10000000001→101→1
3→0→→0→10000000001→101→1
4→0→-1→2→10000000001→102→1
5→0→11016→2→10000000001→102→1
6→0→15887→1→10000000001→103→1
7→0→-25567→1→10000000001→104→1
8→0→-3622→2→10000000001→104→1
9→0→59→1→10000000002→101→1
10→0→365→1→10000000001→999→1
""",
    "countries": "10000000001,Россия\n10000000002,Elsewhere\n",
    "cities": "Alpha;1\nBeta;2\nGamma;3\nDelta;4\nOmega;5\n",
    "city_map": "101→1\n102→2\n103→3\n104→4\n",
    "products": "Bread;1\nMilk;2\nCaviar;3\nSalt;4\n",
    "watchlist": "1\n2\n2\n9\n",
    "prices": """\
1;1;30,00
2;1;20,00
3;1;10.00
4;1;20,00
1;2;50,10
2;2;70,20
3;2;40,00
4;2;
5;2;80,00
1;3;900,00
3;3;1000,50
2;4;20,00
4;4;n/a
2;5;99,99
""",
    "corpus": "The theory, then: THE end.\nit's a re-entry 4ever\nabc123abd ab_c\nnaïve café Привет\n",
    "shop_product": '0→water\n1→milk\n2→bread; rye\n2→bread "white"\n3→salt\n10→tea\n',
    "shop_price": "0;5\n1;59,90\n2;30.5\n2;32,00\n4;7\n10;n/a\n",
}


def write_text_tables(folder: str) -> str:
    """Writes every table as ``folder/<name>/part-0.txt``; returns ``folder``."""
    for name, text in TEXT_TABLES.items():
        os.makedirs(os.path.join(folder, name), exist_ok=True)
        with open(os.path.join(folder, name, "part-0.txt"), "w", encoding="utf-8") as f:
            f.write(text.replace("→", "\t"))
    return folder


def write_parquet_tables(spark, text_folder: str, folder: str) -> str:
    """Reads the text tables with their declared schemas and writes them as
    ``folder/<name>.parquet``; returns ``folder``."""
    from marketlens.sources.tables import load

    for name in TEXT_TABLES:
        load(spark, text_folder, name, fmt="text").write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
