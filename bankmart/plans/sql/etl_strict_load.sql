WITH ${plans/strict_stages}
FROM newest
