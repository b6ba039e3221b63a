-- A double as the hex digits of its eight little-endian bytes.
array_to_string(
    [if(isnan($input), '7FF8000000000000', hex($input::BIT::BLOB))[i:i + 1] FOR i IN range(15, 0, -2)],
    ''
)
