-- The UTC date of epoch milliseconds.
DATE '1970-01-01' + try_cast($input // 86400000 AS INTEGER)
