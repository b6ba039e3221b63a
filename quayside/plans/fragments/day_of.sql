-- The UTC date of a timestamp.
make_timestamp(epoch_us($input))::DATE
