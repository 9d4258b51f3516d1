"""Tests for data dictionary searches, type conflicts, stored table type conversions and the lake column catalog."""

import itertools
import random
import re
from decimal import Decimal

import pytest

from loadbay.errors import (
    ValueConversionError,
    ConcurrentModificationError,
    InvalidArgumentError,
)
from loadbay.operators import dictionary, loads, retyping, type_consistency
from loadbay.plans import schemas
from loadbay.sources.inventory import build_column_catalog
from loadbay.sources.tables import create_local_df, table_path
from tests.support import (
    data_dir,
    list_data_files,
    entry,
    numbers,
    make_plant_df,
    rows,
    values,
)

CATALOG_SCHEMA = "owner string, table_name string, column_name string, full_data_type string, is_custom boolean"


def make_dictionary_columns_df(spark, relations: dict[str, set[str]]):
    """Build a ``dict_columns`` DataFrame for owner ``O``, marking columns that start with ``$`` as hidden."""
    records = [
        {
            "owner": "O",
            "table_name": table,
            "column_name": name,
            "hidden_column": "YES" if name[0] == "$" else "NO",
        }
        for table, column_names in relations.items()
        for name in column_names
    ]
    return make_plant_df(spark, "dict_columns", records)


def test_full_data_type_formats_every_type_family(spark):
    cases = [
        ("CHAR", 3, None, None, "C", "CHAR(3 CHAR)"),
        ("CHAR", 3, None, None, None, "CHAR(3 BYTE)"),
        ("VARCHAR2", 9, None, None, "C", "VARCHAR2(9)"),
        ("NUMBER", 22, None, 0, None, "NUMBER"),
        ("NUMBER", 22, 5, None, None, "NUMBER(5)"),
        ("NUMBER", 22, 5, -2, None, "NUMBER(5,-2)"),
        ("FLOAT", 22, 126, None, None, "FLOAT(126)"),
        ("FLOAT", 22, None, None, None, "FLOAT"),
        ("TIMESTAMP(6)", 11, None, None, None, "TIMESTAMP()"),
        (
            "TIMESTAMP(3) WITH TIME ZONE",
            13,
            None,
            3,
            None,
            "TIMESTAMP(3) WITH TIME ZONE",
        ),
        (
            "TIMESTAMP(3) WITH LOCAL TIME ZONE",
            11,
            None,
            3,
            None,
            "TIMESTAMP WITH LOCAL TIME ZONE",
        ),
        ("INTERVAL YEAR(2) TO MONTH", 5, 2, 0, None, "INTERVAL YEAR(2) TO MONTH"),
        (
            "INTERVAL DAY(2) TO SECOND(6)",
            11,
            2,
            6,
            None,
            "INTERVAL DAY(2) TO SECOND(6)",
        ),
        ("UROWID", 4000, None, None, None, "UROWID"),
        ("UROWID", 10, None, None, None, "UROWID(10)"),
        ("number", 22, 5, 2, None, "number"),
    ]
    schema = "data_type string, data_length int, data_precision int, data_scale int, char_used string, wanted string"
    formatted_df = type_consistency.with_full_data_type(
        create_local_df(spark, cases, schema)
    )
    assert rows(formatted_df.filter("NOT full_data_type <=> wanted")) == []


def test_conflicts_list_all_type_pairs_and_fix_plan_targets_most_common_type(spark):
    types = {
        "ID": {
            "A": "BIGINT",
            "B": "BIGINT",
            "C": "BIGINT",
            "D": "INT",
            "E": "INT",
            "F": "POINT_T",
        },
        "CODE": {"A": "INT", "B": "STRING"},
        "NAME": {"A": "STRING", "B": "STRING"},
    }
    columns = [
        ("O", table, name, dtype, dtype == "POINT_T")
        for name in types
        for table, dtype in types[name].items()
    ]
    catalog_df = create_local_df(spark, columns, CATALOG_SCHEMA)
    conflicts = rows(
        type_consistency.find_type_conflicts(catalog_df),
        "column_name",
        "table_name",
        "alt_table_name",
    )
    assert conflicts == [
        ("CODE", "A", "B"),
        ("ID", "A", "D"),
        ("ID", "A", "F"),
        ("ID", "D", "F"),
    ]
    assert rows(
        type_consistency.type_fix_plan(catalog_df),
        "column_name",
        "table_name",
        "to_type",
        "fix_action",
    ) == [
        ("CODE", "A", None, "tie"),
        ("CODE", "B", None, "tie"),
        ("ID", "D", "BIGINT", "retype"),
        ("ID", "E", "BIGINT", "retype"),
        ("ID", "F", "BIGINT", "custom"),
    ]


def test_find_tables_normalizes_unquoted_names_and_matches_prefixes_literally(spark):
    columns_df = make_dictionary_columns_df(
        spark, {"V_A": {"X", "$Y"}, "VXA": {"X", "x"}, "T": {"X", "$Y"}}
    )
    object_types = {"V_A": "VIEW", "VXA": "VIEW", "T": "TABLE"}
    objects = [
        {"owner": "O", "object_name": name, "object_type": object_type}
        for name, object_type in object_types.items()
    ]
    objects = make_plant_df(spark, "dict_objects", objects * 2)

    def find_table_names(*column_names, **filters):
        return values(
            dictionary.find_tables(columns_df, objects, column_names, **filters),
            "table_name",
        )

    assert find_table_names(" x", "X", "$y") == ["T", "V_A"]
    assert find_table_names('"x"') == ["VXA"]
    assert find_table_names("x", prefix="v_", owner="o") == ["V_A"]
    assert find_table_names("x", kind="anything") == ["T"]
    for invalid_names in [(), ('"x',), ("",)]:
        with pytest.raises(InvalidArgumentError):
            find_table_names(*invalid_names)


@pytest.fixture(scope="module")
def relations():
    """Return a random column set per table, drawn from few names so many sets are equal, nested or nearly equal."""
    rng = random.Random(4)
    return {
        f"T{n:03}": set(rng.sample("abcdefghijkl", rng.randint(0, 12)))
        for n in range(200)
    }


@pytest.fixture
def relation_columns(spark, relations):
    return make_dictionary_columns_df(
        spark,
        {
            table: column_names | {"$hidden"}
            for table, column_names in relations.items()
        },
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_tables_match_brute_force_jaccard_similarity(
    relations, relation_columns, threshold
):
    expected = [
        (
            table_a,
            table_b,
            len(cols_a & cols_b),
            len(cols_a & cols_b) / len(cols_a | cols_b),
        )
        for (table_a, cols_a), (table_b, cols_b) in itertools.combinations(
            relations.items(), 2
        )
        if cols_a and len(cols_a & cols_b) / len(cols_a | cols_b) >= threshold
    ]
    assert (
        rows(
            dictionary.find_similar_tables(relation_columns, threshold).drop(
                "owner_a", "owner_b"
            )
        )
        == expected
    )


def test_candidate_sources_match_brute_force_subset_check(
    spark, relations, relation_columns
):
    conf_df = make_plant_df(
        spark,
        "load_conf",
        [entry(name.lower(), source_obj="t001") for name in relations],
    )
    expected = [
        (target.lower(), source, len(source_cols - target_cols), source == "T001")
        for (target, target_cols), (source, source_cols) in itertools.permutations(
            relations.items(), 2
        )
        if target_cols and target_cols <= source_cols
    ]
    assert (
        rows(
            dictionary.find_sources_for_targets(conf_df, relation_columns).drop(
                "target_own", "owner"
            )
        )
        == expected
    )


def test_cast_loss_check_counts_null_failed_rounded_and_exact_values(spark):
    exact = ["1", " -2.50 ", "999999.990000", "0" * 50 + "1"]
    rounded = ["1.005", "0." + "0" * 60 + "1"]
    failed = ["", "1e2", ".5", "5.", "+1", "1\n", "\t1", "999999.995", "9" * 60]
    df = create_local_df(
        spark, [(text,) for text in [None, *exact, *rounded, *failed]], "v string"
    )
    counts_df = retyping.check_cast_loss(df, {"v": "decimal(8,2)"})
    assert rows(counts_df) == [
        ("v", "decimal(8,2)", 1, len(failed), len(rounded), len(exact))
    ]


@pytest.mark.parametrize(
    ("to_type", "exact", "rounded"),
    [
        ("date", "2024-01-31", "2024-01-31 15:00"),
        (
            "timestamp_ntz",
            "2024-01-31 15:00:00.123456000",
            "2024-01-31 15:00:00.1234567",
        ),
        ("float", "0.10", "16777217"),
        ("double", "1e3", "9" * 30),
    ],
)
def test_string_cast_with_precision_loss_counts_as_rounded(
    spark, to_type, exact, rounded
):
    df = create_local_df(spark, [(exact,), (exact,), (rounded,)], "v string")
    assert rows(
        retyping.check_cast_loss(df, {"v": to_type}), "num_exact", "num_rounded"
    ) == [(2, 1)]


def test_conversion_includes_concurrent_appends_and_preserves_column_order_and_partitions(
    spark, table
):
    table.save(
        create_local_df(spark, [(1, "a"), (12, "b"), (None, "c")], "v int, w string"),
        partition_by="v div 10",
    )
    with retyping.Conversion(table, {"V": "decimal(5,0)"}) as conversion:
        conversion.catch_up()
        loads.append(table, create_local_df(spark, [(2, "d")], "v int, w string"))
        assert table.read().dtypes[0] == ("v", "int") and table.read().count() == 4
        conversion.finish()
    assert table.read().dtypes == [("v", "decimal(5,0)"), ("w", "string")]
    assert rows(table.read()) == [(1, "a"), (2, "d"), (12, "b"), (None, "c")]
    assert {folder.rpartition("=")[2] for folder in table.version().folders} == {
        "0",
        "1",
        "none",
    }
    assert len(list_data_files(table)) == len(table.read().inputFiles())


def test_conversion_rolls_back_when_late_row_would_be_rounded(spark, table):
    table.save(create_local_df(spark, [(Decimal("1.0"),)], "v decimal(2,1)"))
    with pytest.raises(ValueConversionError), retyping.Conversion(
        table, {"v": "int"}
    ) as conversion:
        conversion.catch_up()
        table.append(create_local_df(spark, [(Decimal("1.5"),)], "v decimal(2,1)"))
        conversion.finish()
    assert values(table.read(), "v") == [Decimal("1.0"), Decimal("1.5")]
    assert table.unused_folders() == []


def test_conversion_does_not_restore_concurrently_deleted_rows(spark, table):
    table.save(numbers(spark, 1))
    with pytest.raises(ConcurrentModificationError), retyping.Conversion(
        table, {"v": "string"}
    ) as conversion:
        conversion.catch_up()
        table.replace(numbers(spark, 2))
        conversion.finish()
    assert values(table.read(), "v") == [2]


def test_append_with_stale_schema_is_rejected_after_conversion(spark, table):
    stale_version = table.save(numbers(spark, 1)).version()
    retyping.retype_columns(table, {"v": "string"})
    with pytest.raises(ConcurrentModificationError):
        table.exchange(stale_version, (), numbers(spark, 2))
    assert values(table.read(), "v") == ["1"]


def test_repair_converts_castable_columns_logs_failures_and_is_idempotent(
    spark, journal
):
    warehouse = journal.warehouse
    for name in "ABC":
        warehouse.table("O", name).create("id bigint, qty int")
    mixed_table = warehouse.table("O", "MIXED").save(
        create_local_df(spark, [("a few", "7")], "qty string, ID string")
    )
    empty_table = warehouse.table("P", "EMPTY").create("id string, qty array<int>")
    assert rows(
        retyping.repair_types(journal, ["o", "p"]),
        "table_name",
        "column_name",
        "outcome",
    ) == [
        ("EMPTY", "id", "retyped"),
        ("EMPTY", "qty", "custom"),
        ("MIXED", "id", "retyped"),
        ("MIXED", "qty", "failed"),
    ]
    assert rows(mixed_table.read()) == [
        ("a few", 7)
    ] and mixed_table.read().columns == ["qty", "ID"]
    assert empty_table.read().dtypes[0] == ("id", "bigint")
    assert values(journal.error_log.read(), "code") == [ValueConversionError.code]
    assert "retyped" not in values(
        retyping.repair_types(journal, ["o", "p"]), "outcome"
    )


def test_column_catalog_lists_multi_file_tables_once_and_includes_empty_tables(
    spark, tmp_path
):
    nested_df = spark.range(10, numPartitions=4).selectExpr(
        "id", "map(id, id) m", "struct(id) s", "id % 2 AS part"
    )
    nested_df.write.partitionBy("part").parquet(str(tmp_path / "many files"))
    create_local_df(spark, [], "price decimal(7,3), at timestamp").write.parquet(
        str(tmp_path / "empty.parquet")
    )
    assert rows(
        build_column_catalog(spark, [str(path) for path in tmp_path.iterdir()])
    ) == [
        ("EMPTY", "AT", 2, "TIMESTAMP", None, None, False, 0),
        ("EMPTY", "PRICE", 1, "DECIMAL", 7, 3, False, 0),
        ("MANY FILES", "ID", 1, "BIGINT", None, None, False, 10),
        ("MANY FILES", "M", 2, "MAP", None, None, True, 10),
        ("MANY FILES", "S", 3, "STRUCT", None, None, True, 10),
    ]


def test_column_catalog_matches_spark_schemas_and_row_counts(spark):
    folder, expected = data_dir("sf0.001"), []
    for name in schemas.LAKE_TABLES:
        df = spark.read.parquet(table_path(folder, name))
        row_count = df.count()
        for position, field in enumerate(df.schema, start=1):
            dtype = re.match("[a-z]+", field.dataType.simpleString())[0]
            expected.append(
                (name.upper(), field.name.upper(), position, dtype.upper(), row_count)
            )
    catalog_df = schemas.column_catalog(spark, folder)
    assert rows(
        catalog_df, "table_name", "column_name", "column_id", "data_type", "num_rows"
    ) == sorted(expected)


def test_type_conflicts_are_detected_in_lake_catalog(spark):
    catalog_df = type_consistency.build_lake_catalog(
        schemas.column_catalog(spark, data_dir("sf0.001"))
    )
    assert values(catalog_df.filter("column_name = 'YIELD'"), "full_data_type") == [
        "DECIMAL(3,2)"
    ]
    conflicts_df = type_consistency.find_type_conflicts(catalog_df)
    assert rows(
        conflicts_df, "column_name", "full_data_type", "alt_full_data_type"
    ) == [("QTY", "INT", "BIGINT")]


def test_column_catalog_disambiguates_tables_with_same_name(spark, tmp_path):
    spark.range(3).selectExpr("int(id) AS qty").write.parquet(
        str(tmp_path / "a" / "orders")
    )
    spark.range(5).selectExpr("string(id) AS qty").write.parquet(
        str(tmp_path / "b" / "orders")
    )
    catalog_df = build_column_catalog(
        spark, [f"{tmp_path}/{name}" for name in ("a/orders", "b/orders", "b/orders/")]
    )
    assert rows(catalog_df, "table_name", "data_type", "num_rows") == [
        ("A.ORDERS", "INT", 3),
        ("B.ORDERS", "STRING", 5),
    ]
    with pytest.raises(InvalidArgumentError, match="same name"):
        build_column_catalog(
            spark, [f"{tmp_path}/orders", f"{tmp_path}/ORDERS.parquet"]
        )


def test_column_catalog_counts_only_committed_rows_of_stored_tables(spark, journal):
    populated_table = journal.warehouse.table("O", "FULL")
    empty_table = journal.warehouse.table("O", "EMPTY").create("at date")
    populated_table.stage(
        populated_table.save(numbers(spark, 1, 2, 11), "v div 10").version(),
        numbers(spark, 3),
    )
    catalog_df = build_column_catalog(spark, [populated_table.path, empty_table.path])
    assert rows(catalog_df, "table_name", "column_name", "num_rows") == [
        ("EMPTY", "AT", 0),
        ("FULL", "V", 3),
    ]


def test_fix_plan_from_data_dictionary_can_be_applied(spark, journal):
    types = {
        "A": "NUMBER(5,1)",
        "B": "NUMBER(5,1)",
        "STORED": "VARCHAR2(9)",
        "ABSENT": "CLOB",
    }
    catalog_df = create_local_df(
        spark,
        [("O", name, "QTY", dtype, False) for name, dtype in types.items()],
        CATALOG_SCHEMA,
    )
    stored_table = journal.warehouse.table("O", "STORED").save(
        create_local_df(spark, [("7.5",)], "qty string")
    )
    report_df = retyping.apply_fix_plan(
        journal, type_consistency.type_fix_plan(catalog_df)
    )
    assert rows(report_df, "table_name", "outcome") == [
        ("ABSENT", "failed"),
        ("STORED", "retyped"),
    ]
    assert stored_table.read().dtypes == [("qty", "decimal(5,1)")] and values(
        stored_table.read(), "qty"
    ) == [Decimal("7.5")]
