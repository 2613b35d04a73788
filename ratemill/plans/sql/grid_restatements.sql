WITH figures AS (
    SELECT * FROM {{grid_cells}}
    WHERE figure IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, fetched_at, period, column_name ORDER BY row_no DESC, col_no) = 1
)
SELECT source, period, column_name, fetched_at,
    lag(fetched_at) OVER history AS previous_fetched_at, lag(figure) OVER history AS old_figure, figure AS new_figure
FROM figures
WINDOW history AS (PARTITION BY source, period, column_name ORDER BY fetched_at)
QUALIFY old_figure <> new_figure
