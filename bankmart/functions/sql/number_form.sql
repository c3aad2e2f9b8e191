'-?[0-9]{1,15}(\.[0-9]+)?'
