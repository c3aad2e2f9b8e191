'-?[0-9]{1,15}'
