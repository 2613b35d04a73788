SELECT source, row_no, col_no, period, column_name, cell_text, figure FROM {{grid_cells}} WHERE is_latest
