"""CSV table layouts: headers, column order and the text format of each column."""
