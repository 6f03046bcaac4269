-- Group 1 is the first run of five digits that touches no letter, digit or underscore.
'(?:^|[^\pL\pN_])(\p{Nd}{5})(?:[^\pL\pN_]|$)'
