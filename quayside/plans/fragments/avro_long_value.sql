-- The number in the hex digits of a zigzag integer.
list_transform(
    [list_sum([(('0x' || $input[2 * i + 1:2 * i + 2])::INTEGER % 128)::HUGEINT << (7 * i)
               FOR i IN range(length($input) // 2)]) % (1::HUGEINT << 64)],
    lambda zigzag: (CASE WHEN zigzag % 2 = 0 THEN zigzag // 2 ELSE -(zigzag + 1) // 2 END)::BIGINT
)[1]
