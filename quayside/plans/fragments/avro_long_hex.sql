-- A number as the hex digits of a zigzag integer.
list_transform(
    [CASE WHEN $input < 0 THEN -2 * $input::HUGEINT - 1 ELSE 2 * $input::HUGEINT END],
    lambda zigzag: array_to_string(
        [printf('%02X', ((zigzag >> shift) % 128 + if(zigzag >> shift > 127, 128, 0))::INTEGER)
         FOR shift IN range(0, 70, 7) IF shift = 0 OR zigzag >> shift > 0],
        ''
    )
)[1]
