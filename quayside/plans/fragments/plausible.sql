-- Epoch milliseconds within the years 2000 to 2099.
$input >= 946684800000 AND $input < 4102444800000
